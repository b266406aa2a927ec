"""Town ratings: parsing, global rank, top-k and best rating per postal code.

Rating documents are ranked by rating descending (missing ratings last),
then postal text, then document id, which is a total order. The global rank
is computed with range partitioning and partition offsets instead of one
unpartitioned window; the top-k list uses Spark's take-ordered plan, which
keeps only k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitat.functions import reference_sql as R
from habitat.functions.documents import parse_rating
from habitat.operators.numbering import number_in_order

TOP_K = 100


def rating_documents(city_ratings: DataFrame) -> DataFrame:
    """One row per rating document with its typed fields."""
    parsed = city_ratings.select("doc_id", parse_rating("body").alias("r"))
    return parsed.select(
        "doc_id",
        F.col("r.ville").alias("ville"),
        F.col("r.postal").alias("postal"),
        F.col("r.note_moyenne").alias("note_moyenne"),
        F.col("r.nombre_avis").alias("nombre_avis"),
    )


def rating_order() -> list[Column]:
    """Rating descending (missing last), postal text (missing last), then document id."""
    return [
        F.col("note_moyenne").desc_nulls_last(),
        F.col("postal").asc_nulls_last(),
        F.col("doc_id").asc(),
    ]


def ranked_ratings(city_ratings: DataFrame) -> DataFrame:
    """Every rating document with its 1-based ``rank`` and the document ``total``."""
    return number_in_order(rating_documents(city_ratings), rating_order(), id_col="rank", total_col="total")


def city_rank(city_ratings: DataFrame) -> DataFrame:
    """Every rating document with its 1-based rank and the number of documents."""
    return ranked_ratings(city_ratings).select("doc_id", "postal", "note_moyenne", "rank", "total")


def top_rated_cities(city_ratings: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k best-rated documents with their positions 1..k."""
    top = rating_documents(city_ratings).orderBy(*rating_order()).limit(k)
    # At most k rows remain, so numbering them in one window is cheap.
    position = F.row_number().over(Window.orderBy(*rating_order()))
    return top.select("doc_id", "ville", "postal", "note_moyenne", "nombre_avis", position.cast("int").alias("position"))


def top_rated_postals(city_ratings: DataFrame, k: int = TOP_K) -> DataFrame:
    """Distinct postal texts of the k best-rated documents."""
    return top_rated_cities(city_ratings, k).select("postal").where(F.col("postal").isNotNull()).distinct()


def rating_lookup(city_ratings: DataFrame) -> DataFrame:
    """Best-ranked rating document per exact postal text, with the number of matches.

    The best document is a ``min`` over a struct ordered like the ranking,
    so it is found with partial aggregation and no sort of the whole table.
    """
    docs = rating_documents(city_ratings).where(F.col("postal").isNotNull())
    best = F.min(
        F.struct(
            F.col("note_moyenne").isNull().alias("no_rating"),
            (-F.col("note_moyenne")).alias("neg_rating"),
            "doc_id",
            "ville",
            "note_moyenne",
        )
    )
    return docs.groupBy("postal").agg(best.alias("b"), F.count(F.lit(1)).alias("matches")).select(
        "postal", F.col("b.doc_id").alias("doc_id"), F.col("b.ville").alias("ville"),
        F.col("b.note_moyenne").alias("note_moyenne"), "matches",
    )


def best_rating_by_postal(city_ratings: DataFrame) -> DataFrame:
    """Rating, global rank and total of the best-ranked document per postal text."""
    ranked = ranked_ratings(city_ratings).where(F.col("postal").isNotNull())
    best = F.min(F.struct("rank", "note_moyenne", "total"))
    return ranked.groupBy("postal").agg(best.alias("b")).select(
        "postal",
        F.col("b.note_moyenne").alias("rating"),
        F.col("b.rank").alias("rank"),
        F.col("b.total").alias("total"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

CITY_RANK_SQL = f"""
SELECT doc_id, postal, note_moyenne, rank, total FROM {R.ranked_ratings_view()} r
"""

TOP_RATED_CITIES_SQL = f"""
SELECT doc_id, ville, postal, note_moyenne, nombre_avis, CAST(rank AS INTEGER) AS position
FROM {R.ranked_ratings_view()} r WHERE rank <= {TOP_K}
"""

RATING_LOOKUP_SQL = f"""
SELECT postal, doc_id, ville, note_moyenne, matches FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY postal ORDER BY rank) AS k, COUNT(*) OVER (PARTITION BY postal) AS matches
  FROM {R.ranked_ratings_view()} r WHERE postal IS NOT NULL
) b WHERE k = 1
"""
