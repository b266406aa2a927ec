"""Results stay exact when one key holds a third of the rows, and hot groups are split across tasks."""

from __future__ import annotations

import os

import pytest
from compare import differences
from pyspark.sql import functions as F

from habitat import jobs
from habitat.operators.percentiles import group_positions
from habitat.plans import crime as crime_plans
from habitat.plans import curated, market, metrics, overview, quality
from habitat.plans.market import price_per_m2_lines
from habitat.sources.tables import RAW_TABLES, read_table


@pytest.fixture(scope="module")
def skewed_folder(spark, tmp_path_factory):
    """A copy of the sf0.01 tables where a third of sales share one postal code and a third of crime rows one commune."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    target = str(tmp_path_factory.mktemp("skewed"))
    for name in RAW_TABLES:
        df = read_table(spark, source, name)
        if name == "mutations":
            hot = F.abs(F.hash(*df.columns)) % 3 == 0
            df = df.withColumn("code_postal", F.when(hot, F.lit("13008.0")).otherwise(F.col("code_postal")))
        if name == "crime_counts":
            hot = F.abs(F.hash(*df.columns)) % 3 == 0
            df = df.withColumn("codgeo_2024", F.when(hot, F.lit("13055")).otherwise(F.col("codgeo_2024")))
        df.write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize(
    "name,sql",
    [
        ("avg_price_by_postal", metrics.AVG_PRICE_BY_POSTAL_SQL),
        ("department_overview", overview.DEPARTMENT_OVERVIEW_SQL),
        ("location_details", overview.LOCATION_DETAILS_SQL),
        ("price_per_m2_by_postal", market.PRICE_PER_M2_BY_POSTAL_SQL),
        ("quarantine_bad_sales", quality.QUARANTINE_BAD_SALES_SQL),
        ("crime_rate_by_commune_name", curated.CRIME_RATE_BY_COMMUNE_NAME_SQL),
        ("commune_crime_trend", crime_plans.COMMUNE_CRIME_TREND_SQL),
    ],
)
def test_skewed_results_match(spark, skewed_folder, name, sql):
    assert differences(getattr(jobs, name)(spark, skewed_folder), skewed_folder, sql) is None


def test_hot_group_is_split_across_tasks(spark, skewed_folder):
    lines = price_per_m2_lines(read_table(spark, skewed_folder, "mutations"))
    positions = group_positions(lines, ["postal_code", "type_local"], "price_m2", partitions=8)
    hot = positions.where(F.col("postal_code") == "13008").groupBy("type_local").agg(F.max("_upto"), F.max("_n"))
    for row in hot.collect():
        assert row[1] == row[2]
    slices = (
        lines.groupBy("postal_code", "type_local", "price_m2").count()
        .repartitionByRange(8, "postal_code", "type_local", "price_m2")
        .select("postal_code", F.spark_partition_id().alias("p"))
        .where(F.col("postal_code") == "13008")
        .distinct()
        .count()
    )
    assert slices > 1
