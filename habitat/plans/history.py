"""Indicators as they were once published: every value a place has had, refresh by refresh.

A refresh replaces the published tables, so what the map showed before would be
lost. The history at a path keeps it as a list of changes with one part per
refresh, which holds only the places whose values differ from the refresh
before. Earlier parts are never written again; a version ends where the next
change of its place begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitat.sources.sinks import read_table_or_none, write_table

INDICATORS = ("average_cost", "safety_rate")
CHANGES_SCHEMA = "code_postal string, average_cost decimal(15,2), safety_rate decimal(20,10), listed boolean, refresh int"


def _changes(spark: SparkSession, table: str) -> DataFrame:
    found = read_table_or_none(spark, table, schema=CHANGES_SCHEMA)
    return spark.createDataFrame([], CHANGES_SCHEMA) if found is None else found


def record_indicators(indicators: DataFrame, table: str, refresh: int) -> None:
    """Enter the values (``code_postal``, ``average_cost``, ``safety_rate``) of a refresh in the history at ``table``.

    Refreshes are numbered in the order in which they are entered. The latest
    one may be entered again, for example after it stopped half-way: its part is
    then made anew from the refreshes before it. Places that are no longer
    listed end their version without a new one.
    """
    spark = indicators.sparkSession
    changes = _changes(spark, table)
    latest = changes.agg(F.max("refresh")).first()[0]
    if latest is not None and refresh < latest:
        raise ValueError(f"refresh {refresh} comes before refresh {latest}, which is in the history already")
    values = F.struct(*INDICATORS, "listed")
    before = changes.where(F.col("refresh") < refresh).groupBy("code_postal").agg(F.max_by(values, "refresh").alias("before"))
    now = indicators.select("code_postal", *INDICATORS, F.lit(True).alias("listed")).select("code_postal", values.alias("now"))
    both = now.join(before, "code_postal", "full")
    gone = F.struct(*(F.lit(None).cast(indicators.schema[c].dataType).alias(c) for c in INDICATORS), F.lit(False).alias("listed"))
    changed = both.withColumn("now", F.coalesce("now", gone)).where(~F.col("now").eqNullSafe(F.col("before")))
    write_table(changed.select("code_postal", "now.*"), f"{table}/refresh={refresh}")


def indicator_versions(spark: SparkSession, table: str) -> DataFrame:
    """Every version of each place, numbered from 1, with the refreshes that brought and replaced it (NULL: current)."""
    own = Window.partitionBy("code_postal").orderBy("refresh")
    dated = _changes(spark, table).select(
        "code_postal",
        F.count_if("listed").over(own).cast("int").alias("version"),
        *INDICATORS,
        F.col("refresh").alias("from_refresh"),
        F.lead("refresh").over(own).alias("to_refresh"),
        "listed",
    )
    return dated.where("listed").drop("listed")
