"""Display reports: safety bands, scorecard labels and the per-location drill-down card."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitat.functions import reference_sql as R
from habitat.functions.cleaning import department_of
from habitat.functions.documents import PROFILE_FIGURES
from habitat.functions.labels import (
    VOTE_CANDIDATE,
    VOTE_THRESHOLD,
    euro_text,
    ordinal_label,
    rating_out_of_5,
    safety_label,
    vote_label,
)
from habitat.plans.overview import DEPARTMENT_OVERVIEW_SQL, LOCATION_DETAILS_SQL
from habitat.plans.profiles import FIGURE_COLUMNS, chosen_profiles


def classify_safety(rows: DataFrame) -> DataFrame:
    """Each commune row's crime rate and its safety band."""
    return rows.select("id", "code_postal", "safety_rate", safety_label("safety_rate").alias("safety_label"))


def scorecard_columns() -> list:
    """Ordinal rank, score out of five and euro text of a location row."""
    return [
        ordinal_label("rank").alias("rank_label"),
        rating_out_of_5("rating").alias("rating_out_of_5"),
        euro_text("average_cost").alias("cost_text"),
    ]


def scorecard_labels(details: DataFrame) -> DataFrame:
    """Display labels of every location row."""
    return details.select("code_postal", *scorecard_columns())


def location_scorecard(details: DataFrame, city_profiles: DataFrame, candidate: str = VOTE_CANDIDATE) -> DataFrame:
    """Location details joined to the chosen town profile and turned into display text."""
    profiles = chosen_profiles(city_profiles, candidate).withColumn("_has", F.lit(True))
    joined = details.join(profiles, details["code_postal"] == profiles["departement"], "left")
    vote = F.when(F.col("_has").isNull(), F.lit("Unknown")).otherwise(vote_label("share_text"))
    figures = [F.coalesce(F.col(name), F.lit("N/A")).alias(name) for name in FIGURE_COLUMNS]
    return joined.select(
        *[details[c] for c in details.columns],
        safety_label("safety_rate").alias("safety_label"),
        vote.alias("vote_label"),
        *figures,
        *scorecard_columns(),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SQL_SAFETY = """(CASE WHEN safety_rate IS NULL THEN 'N/A' WHEN safety_rate < 2 THEN 'Safe'
  WHEN safety_rate < 5 THEN 'Moderate' ELSE 'Dangerous' END)"""

_SQL_LABELS = """
  CASE WHEN rank IS NULL OR rank = 0 THEN 'N/A'
       ELSE CAST(rank AS VARCHAR) || CASE WHEN rank % 100 IN (11, 12, 13) THEN 'th' WHEN rank % 10 = 1 THEN 'st'
                                           WHEN rank % 10 = 2 THEN 'nd' WHEN rank % 10 = 3 THEN 'rd' ELSE 'th' END
  END AS rank_label,
  CASE WHEN rating IS NULL OR rating = 0 THEN NULL ELSE CAST(rating AS DOUBLE) / 100 END AS rating_out_of_5,
  CASE WHEN average_cost IS NULL THEN 'N/A'
       ELSE translate(format('{:,.2f}', CAST(average_cost AS DOUBLE)), ',.', chr(8239) || ',') || chr(160) || '€'
  END AS cost_text"""

CLASSIFY_SAFETY_SQL = f"""
SELECT id, code_postal, safety_rate, {_SQL_SAFETY} AS safety_label FROM {R.curated_commune_rows_view()} c
"""

SCORECARD_LABELS_SQL = f"""
SELECT code_postal, {_SQL_LABELS} FROM ({LOCATION_DETAILS_SQL}) d
"""

_SQL_CHOSEN_PROFILES = f"""(
  SELECT * FROM (
    SELECT doc_id, {R.json_text('body', 'departement')} AS departement,
           {R.json_text('body', 'politique', 'tour2', VOTE_CANDIDATE)} AS share_text,
           {', '.join(f"{R.json_text('body', *path)} AS {name}" for name, path in PROFILE_FIGURES)},
           ROW_NUMBER() OVER (PARTITION BY {R.json_text('body', 'departement')} ORDER BY body, doc_id) AS k
    FROM city_profiles WHERE json_valid(body)
  ) p WHERE k = 1 AND departement IS NOT NULL
)"""

_SQL_SHARE_NUMBER = (
    "NULLIF(regexp_extract(regexp_replace(p.share_text, ',', '.'), '^\\s*([+-]?[0-9]+(\\.[0-9]+)?)', 1), '')"
)

LOCATION_SCORECARD_SQL = f"""
SELECT d.*, {_SQL_SAFETY} AS safety_label,
       CASE WHEN p.doc_id IS NULL OR {_SQL_SHARE_NUMBER} IS NULL THEN 'Unknown'
            WHEN CAST({_SQL_SHARE_NUMBER} AS DECIMAL(38,10)) > {VOTE_THRESHOLD} THEN 'Right-leaning'
            ELSE 'Left-leaning' END AS vote_label,
       {', '.join(f"COALESCE(p.{name}, 'N/A') AS {name}" for name, _ in PROFILE_FIGURES)},
       {_SQL_LABELS}
FROM ({LOCATION_DETAILS_SQL}) d LEFT JOIN {_SQL_CHOSEN_PROFILES} p ON d.code_postal = p.departement
"""


def commune_scorecard_export(scorecard: DataFrame, overview: DataFrame) -> DataFrame:
    """The location scorecard with its department's name, region and averages, one row per postal code.

    The department comes from the postal code by the batch rule; codes whose
    department is not in the overview keep NULL department fields. Both sides
    are already aggregated (one row per postal code, one per department).
    """
    departments = overview.select(
        F.col("num_dep").alias("dept_code"),
        "dep_name",
        "region_name",
        F.col("average_cost").alias("dept_average_cost"),
        F.col("safety_rate").alias("dept_safety_rate"),
        "avg_valeur_fonciere",
    )
    located = scorecard.withColumn("dept_code", department_of("code_postal"))
    return located.join(departments, "dept_code", "left").select(*scorecard.columns, *departments.columns)


COMMUNE_SCORECARD_EXPORT_SQL = f"""
SELECT s.*, {R.department_of('s.code_postal')} AS dept_code, o.dep_name, o.region_name, o.average_cost AS dept_average_cost,
       o.safety_rate AS dept_safety_rate, o.avg_valeur_fonciere
FROM ({LOCATION_SCORECARD_SQL}) s
LEFT JOIN ({DEPARTMENT_OVERVIEW_SQL}) o ON {R.department_of('s.code_postal')} = o.num_dep
"""
