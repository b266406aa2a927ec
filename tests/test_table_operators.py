"""Generic table operators on rows built here (codes and names are made up)."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from habitat.operators import tables as T


def test_audit_columns_share_one_timestamp(spark):
    at = datetime.datetime(2024, 7, 17, 3, 23, 17)
    rows = T.audit_columns(spark.createDataFrame([(1,), (2,)], "x int"), at).collect()
    assert {(r["created_at"], r["updated_at"]) for r in rows} == {(at, at)}
    live = T.audit_columns(spark.createDataFrame([(1,), (2,)], "x int")).collect()
    assert len({(r["created_at"], r["updated_at"]) for r in live}) == 1


def test_typing_operators(spark):
    df = spark.createDataFrame([("12,5", "3.0", " 85.0", "03/01/2022", "1400.0", "1001", "7")],
                               "p string, n string, s string, d string, c string, i string, dep string")
    out = T.clean_decimal_commas(df, {"p": "decimal(15,2)"})
    out = T.coerce_types(out, {"n": "int", "s": "decimal(10,2)"})
    out = T.clean_dates(out, ["d"])
    out = T.repair_postal_codes(out, "c")
    out = T.pad_codes(out, ["i"])
    out = T.normalize_department_codes(out, "dep")
    out = T.derive_department(out, "c")
    row = out.first()
    assert (row["p"], row["n"], row["s"], row["d"], row["c"], row["i"], row["dep"], row["dept_code"]) == (
        Decimal("12.50"), 3, Decimal("85.00"), datetime.date(2022, 1, 3), "01400", "01001", "07", "01")


def test_sampling_first_rows_and_lookup(spark):
    df = spark.createDataFrame([(i, f"k{i % 3}", 10 - i) for i in range(10)], "x int, k string, v int")
    numbered = T.assign_row_ids(df, [F.col("x").asc()])
    assert [r["x"] for r in T.stride_sample(numbered, 4).orderBy("id").collect()] == [0, 4, 8]
    assert [r["x"] for r in T.first_rows(df, [F.col("v").asc()], 2).collect()] == [9, 8]
    firsts = {r["k"]: r["x"] for r in T.document_lookup(df, "k", ["v"]).collect()}
    assert firsts == {"k0": 9, "k1": 7, "k2": 8}
    only = T.document_lookup(df, "k", ["v"], values=["k1"]).collect()
    assert [r["k"] for r in only] == ["k1"]
    top = T.ranked_within(df, ["k"], [F.col("v").desc()], 1).collect()
    assert {r["k"]: r["x"] for r in top} == {"k0": 0, "k1": 1, "k2": 2}


def test_constraint_violations_and_geolocation(spark):
    df = spark.createDataFrame([("01", "A", "R"), ("01", "A", "R"), ("02", None, "R"), (None, "C", None)],
                               "code string, name string, region string")
    got = {(r["code"], r["rule"], r["lines"]) for r in T.constraint_violations(df, "code", ["name", "region"]).collect()}
    assert got == {("01", "duplicate_key", 2), ("02", "missing_name", 1), (None, "missing_code", 1)}
    points = spark.createDataFrame([(1.0, 2.0), (None, 2.0), (1.0, None)], "latitude double, longitude double")
    assert T.geolocated_rows(points).count() == 1
