"""The history of published indicators over several made-up refreshes."""

from __future__ import annotations

from decimal import Decimal

import pytest

from habitat.plans.history import indicator_versions, record_indicators


def test_versions_follow_the_refreshes(spark, scratch):
    table = f"{scratch}/history"

    def enter(number, **costs):
        rows = [(code, None if cost is None else Decimal(cost), None) for code, cost in costs.items()]
        schema = "code_postal string, average_cost decimal(15,2), safety_rate decimal(20,10)"
        record_indicators(spark.createDataFrame(rows, schema), table, number)

    def versions():
        rows = indicator_versions(spark, table).collect()
        return {(r["code_postal"], r["version"]): (r["average_cost"], r["from_refresh"], r["to_refresh"]) for r in rows}

    enter(1, same=5, moves=5, returns=1, empty=None, leaves=3)
    enter(2, same=5, moves=5, returns=2, empty=None, new=4)
    enter(3, same=5, moves=6, returns=1, empty=7, new=4, leaves=3)
    expected = {
        ("same", 1): (5, 1, None), ("moves", 1): (5, 1, 3), ("moves", 2): (6, 3, None),
        ("returns", 1): (1, 1, 2), ("returns", 2): (2, 2, 3), ("returns", 3): (1, 3, None),
        ("empty", 1): (None, 1, 3), ("empty", 2): (7, 3, None), ("new", 1): (4, 2, None),
        ("leaves", 1): (3, 1, 2), ("leaves", 2): (3, 3, None),
    }
    assert versions() == expected
    enter(3, same=5, moves=6, returns=1, empty=7, new=4, leaves=3)
    enter(4, same=5, moves=6, returns=1, empty=7, new=4, leaves=3)
    assert versions() == expected
    with pytest.raises(ValueError):
        enter(2, same=9)
