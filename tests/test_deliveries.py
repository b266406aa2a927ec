"""Delivered files survive odd values; re-issued sales change only what differs."""

from __future__ import annotations

from datetime import datetime

import builders as B
from pyspark.sql import functions as F

from habitat.operators.numbering import number_copies
from habitat.plans import curated

FIRST, SECOND = datetime(2024, 1, 1), datetime(2024, 2, 1)


def sale(price, department="01", **more):
    return {"valeur_fonciere": price, "code_departement": department, "date_mutation": "02/01/2022", **more}


def test_spaces_around_a_price_are_ignored(spark):
    rows = curated.curated_sales(B.sales(spark, [sale(" 185000,00 "), sale("1 850,00")])).collect()
    assert sorted(str(r["valeur_fonciere"]) for r in rows) == ["185000.00", "None"]


def test_copies_of_a_frequent_key_are_numbered_across_tasks(spark):
    rows = spark.range(0, 1000, 1, 7).withColumn("key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 50))
    found = number_copies(rows, "key").groupBy("key").agg(F.sort_array(F.collect_list("copy")).alias("copies")).collect()
    assert all(r["copies"] == list(range(1, len(r["copies"]) + 1)) for r in found)
    assert sum(len(r["copies"]) for r in found) == 1000


def test_numbering_copies_broadcasts_no_table(spark):
    found = number_copies(spark.range(100).withColumn("key", F.col("id") % 50), "key")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
