"""Approximate sketches within their stated error, profile schema checks and plan shape."""

from __future__ import annotations

import contextlib
import io
import math

import builders as B
import pytest
from pyspark.sql import functions as F

from habitat import jobs
from habitat.plans import market
from habitat.plans.metrics import sale_prices
from habitat.sources.tables import read_table


def rank_ok(values, v, r):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    tolerance = math.ceil(0.01 * n)
    return v in values and below + 1 <= r + tolerance and at_most >= r - tolerance


def test_approximate_median_and_deciles_hold_their_rank_error(spark, small_folder):
    mutations = read_table(spark, small_folder, "mutations")
    prices = {}
    for row in sale_prices(mutations).where(F.col("price").isNotNull()).select("dept_code", "postal_code", "price").collect():
        prices.setdefault(("d", row["dept_code"]), []).append(row["price"])
        prices.setdefault(("p", row["postal_code"]), []).append(row["price"])
    for row in market.approx_median_price_by_department(mutations).collect():
        values = prices[("d", row["dept_code"])]
        assert row["sales"] == len(values)
        assert rank_ok(values, row["median_price"], math.ceil(len(values) / 2))
    for row in market.approx_price_deciles_by_postal(mutations).collect():
        values = prices[("p", row["postal_code"])]
        deciles = row["deciles"]
        assert deciles == sorted(deciles)
        for k, v in enumerate(deciles, start=1):
            assert rank_ok(values, v, math.ceil(k * len(values) / 10))


def test_approximate_distinct_postal_codes(spark, small_folder):
    mutations = read_table(spark, small_folder, "mutations")
    exact = {r["dept_code"]: r["n"] for r in sale_prices(mutations).groupBy("dept_code").agg(
        F.count_distinct("postal_code").alias("n")).collect()}
    for row in market.approx_distinct_postal_by_department(mutations).collect():
        assert abs(row["postal_codes"] - exact[row["dept_code"]]) <= max(1, 0.05 * exact[row["dept_code"]])


@pytest.mark.parametrize("name", ["department_overview", "location_details", "city_rank", "quarantine_bad_sales",
                                  "price_per_m2_by_postal", "curated_crime", "featured_cities"])
def test_plans_stay_on_the_jvm_without_cartesian_products(spark, small_folder, name):
    captured = io.StringIO()
    with contextlib.redirect_stdout(captured):
        getattr(jobs, name)(spark, small_folder).explain()
    plan = captured.getvalue()
    assert "== Physical Plan ==" in plan
    for marker in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert marker not in plan


def test_department_overview_reads_sales_through_shared_sums(spark, small_folder):
    captured = io.StringIO()
    with contextlib.redirect_stdout(captured):
        jobs.department_overview(spark, small_folder).explain()
    scans = [line for line in captured.getvalue().splitlines() if "FileScan parquet" in line]
    assert scans, "the plan should scan the raw tables"
    assert not any("valeur_fonciere" in line for line in scans)


def test_sale_lines_are_not_moved_to_find_implausible_prices(spark, small_folder):
    # As with tables that Spark takes for too large to broadcast unasked.
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = jobs.implausible_sale_prices(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_implausible_prices_keep_null_kinds_and_repeats(spark):
    rows = [("75001", None, "100,00")] * 3 + [("75001", None, "9,99")] * 2 + [(None, "Maison", "5,00"), (None, "Maison", "5,00"), (None, "Maison", "51,00")]
    columns = [F.lit(None).cast("string").alias(c) for c in ("date_mutation", "commune")]
    lines = spark.createDataFrame(rows, "code_postal string, type_local string, valeur_fonciere string").select("*", *columns)
    found = sorted((r["type_local"] or "", str(r["price"]), r["verdict"]) for r in market.implausible_sale_prices(lines).collect())
    assert found == [("", "9.99", "too_low")] * 2 + [("Maison", "51.00", "too_high")]
