"""Readers round-trip delivered file formats; sinks replace rather than accumulate."""

from __future__ import annotations

import json
import os
from habitat.sources import sinks


def test_overwrite_replaces_and_append_accumulates(spark, scratch):
    df = spark.range(5)
    sinks.write_table(df, f"{scratch}/t")
    sinks.write_table(df, f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 5
    sinks.append_table(df, f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 10
    assert sinks.read_table_or_none(spark, f"{scratch}/missing") is None
    sinks.document_overwrite(spark.createDataFrame([({"a": 1},)], "m map<string,int>"), f"{scratch}/docs")
    assert sinks.document_scan(spark, f"{scratch}/docs").count() == 1
