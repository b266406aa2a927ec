"""Published map tables brought in line with a re-issued sales file, touching only rows that change.

A table is kept in numbered parts: the full publication is part 0, and every
correction adds a part with the rows that it changed. The last part that has a
row holds its current state. Rows are compared by their figures, so a correction
that stopped half-way is completed by running it again, and running one that is
complete writes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitat.functions.cleaning import PRICE_TYPE, half_up_mean
from habitat.plans import curated
from habitat.plans.metrics import shared_postal_totals
from habitat.sources.sinks import write_table
from habitat.sources.storage import ensure_checkpoint_dir


def publish_whole(rows: DataFrame, table: str) -> None:
    """Replace the table and all its parts."""
    rows.withColumn("part", F.lit(0)).write.mode("overwrite").partitionBy("part").parquet(table)


def current_rows(spark: SparkSession, table: str, key: str) -> DataFrame:
    """The rows of a table as the last correction left them."""
    parts = spark.read.parquet(table)
    row = F.struct(*(c for c in parts.columns if c != "part"))
    return parts.groupBy(key).agg(F.max_by(row, "part").alias("row")).select("row.*")


def correct_figures(rows: DataFrame, fresh: DataFrame, code: str, figures: tuple[str, ...], table: str, run_at: datetime) -> DataFrame:
    """Set the ``figures`` of a table's current ``rows`` to those that ``fresh`` has for their ``code``, NULL if none.

    Only rows with a new figure are written, with ``run_at`` as their
    ``updated_at``. Returns (``code``, ``figure``, ``old_value``, ``new_value``).
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    known = fresh.select(code, *(F.col(f).alias(f"new_{f}") for f in figures))
    same = [F.col(f).eqNullSafe(F.col(f"new_{f}")) for f in figures]
    changed = rows.join(known, code, "left").where(~F.forall(F.array(*same), lambda equal: equal)).checkpoint()
    if not changed.isEmpty():
        last = spark.read.parquet(table).agg(F.max("part")).first()[0]
        new = {f: F.col(f"new_{f}") for f in figures} | {"updated_at": F.lit(run_at).cast(rows.schema["updated_at"].dataType)}
        write_table(changed.withColumns(new).select(*rows.columns), f"{table}/part={last + 1}")
    values = [F.struct(F.lit(f).alias("figure"), F.col(f).alias("old_value"), F.col(f"new_{f}").alias("new_value")) for f in figures]
    report = changed.select(F.col(code).alias("code"), F.inline(F.array(*values)))
    return report.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).distinct()


def publish_price_tables(
    departements: DataFrame, communes: DataFrame, mutations: DataFrame, crime: DataFrame, target: str, run_at: datetime | None = None
) -> None:
    """Publish the commune and department tables under ``target``."""
    publish_whole(curated.curated_communes(communes, mutations, crime, run_at), f"{target}/cartography")
    publish_whole(curated.curated_departments(departements, communes, mutations, crime, run_at), f"{target}/departements")


def correct_price_tables(
    departements: DataFrame, communes: DataFrame, mutations: DataFrame, crime: DataFrame, target: str, run_at: datetime
) -> DataFrame:
    """Bring the price figures of both tables in line with ``mutations`` and report each figure that changed."""
    spark, totals = mutations.sparkSession, shared_postal_totals(mutations)
    cartography, table = f"{target}/cartography", f"{target}/departements"
    mean = half_up_mean(F.col("total"), F.col("priced"), PRICE_TYPE, 2)
    means = totals.select(F.col("postal_code").alias("code_postal"), mean.alias("average_cost"))
    places = correct_figures(current_rows(spark, cartography, "id"), means, "code_postal", ("average_cost",), cartography, run_at)
    fresh = curated.department_rows(departements, communes, mutations, crime, totals, current_rows(spark, cartography, "id"))
    figures = ("average_cost", "avg_valeur_fonciere")
    regions = correct_figures(current_rows(spark, table, "num_dep"), fresh, "num_dep", figures, table, run_at)
    columns = ["dataset", "code", "figure", "old_value", "new_value"]
    changes = places.withColumn("dataset", F.lit("cartography")).unionByName(regions.withColumn("dataset", F.lit("departements")))
    return changes.select(*columns)
