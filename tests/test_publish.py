"""Publishing: staged refresh, reruns, appends, merges and catalog refresh."""

from __future__ import annotations

import datetime
import os

import builders as B
import pytest
from compare import normalize_rows
from pyspark.sql import functions as F
from habitat.plans.overview import department_overview
from habitat.sources.sinks import catalog_table_refresh
from habitat.sources.tables import RawInputs

RUN_AT = datetime.datetime(2024, 7, 17, 12, 0, 0)


def test_catalog_refresh_replaces_rows(spark, small_folder, scratch):
    raw = RawInputs(spark, small_folder)
    table = "overview_refresh_test"
    df = department_overview(raw.departements, raw.communes, raw.mutations, raw.crime_counts, raw.schools)
    catalog_table_refresh(spark, df.where(F.col("num_dep") < "50"), table, f"{scratch}/t")
    again = catalog_table_refresh(spark, df, table, f"{scratch}/t")
    assert normalize_rows(again.collect()) == normalize_rows(df.collect())
    assert dict(again.dtypes)["average_cost"] == "decimal(15,2)"
