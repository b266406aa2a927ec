"""Corrections of a published table on a few made-up rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from habitat.plans.corrections import correct_figures, current_rows, publish_whole

FIRST, SECOND, THIRD = (datetime(2024, month, 1) for month in (1, 2, 3))


def test_only_changed_rows_are_written(spark, scratch):
    table = f"{scratch}/prices"
    schema = "id int, code string, cost decimal(15,2), created_at timestamp, updated_at timestamp"
    costs = [("a", 1), ("a", 1), ("b", 2), ("c", None), ("d", 4), (None, None)]
    rows = [(i, code, cost if cost is None else Decimal(cost), FIRST, FIRST) for i, (code, cost) in enumerate(costs)]
    publish_whole(spark.createDataFrame(rows, schema), table)

    def correct(run_at, **fresh):
        known = spark.createDataFrame([(c, Decimal(v)) for c, v in fresh.items()], "code string, cost decimal(15,2)")
        report = correct_figures(current_rows(spark, table, "id"), known, "code", ("cost",), table, run_at)
        return {tuple(r) for r in report.collect()}

    assert correct(SECOND, a=5, b=2, c=3) == {("a", "cost", 1, 5), ("c", "cost", None, 3), ("d", "cost", 4, None)}
    assert correct(THIRD, a=5, b=2, c=3) == set()
    assert correct(THIRD, a=5, b=7, c=3) == {("b", "cost", 2, 7)}
    found = {r["id"]: (r["cost"], r["created_at"], r["updated_at"]) for r in current_rows(spark, table, "id").collect()}
    assert found == {
        0: (5, FIRST, SECOND), 1: (5, FIRST, SECOND), 2: (7, FIRST, THIRD), 3: (3, FIRST, SECOND), 4: (None, FIRST, SECOND), 5: (None, FIRST, FIRST)
    }
    assert spark.read.parquet(f"{table}/part=1").count() == 4
