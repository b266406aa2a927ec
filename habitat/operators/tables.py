"""Generic table operators used by the plans and available for other sources.

Each takes a DataFrame and column names and returns a DataFrame, built only
from native expressions, windows with bounded or partitioned scope, and
aggregations, so they scale like the plans that use them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitat.functions.cleaning import (
    decimal_text,
    department_number,
    department_of,
    pad_code,
    sale_postal_code,
    strict_date,
    whole_number,
)
from habitat.operators.numbering import number_in_order


def audit_columns(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add equal ``created_at`` and ``updated_at``: the given run time, else one query-time timestamp."""
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumns({"created_at": stamp, "updated_at": stamp})


def clean_decimal_commas(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Read each named column as decimal-comma text of the given decimal type; unreadable gives NULL."""
    return df.withColumns({c: decimal_text(c, t) for c, t in types.items()})


def coerce_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Type text columns: ``int`` via a decimal reading (``3.0`` is 3), decimals and doubles strictly."""
    out = {}
    for c, t in types.items():
        if t in ("int", "integer"):
            out[c] = whole_number(c)
        else:
            out[c] = decimal_text(c, t, comma=False, trim=True)
    return df.withColumns(out)


def clean_dates(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: strict_date(c) for c in cols})


def repair_postal_codes(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, sale_postal_code(col))


def pad_codes(df: DataFrame, cols: list[str], width: int = 5) -> DataFrame:
    return df.withColumns({c: pad_code(c, width) for c in cols})


def normalize_department_codes(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, department_number(col))


def derive_department(df: DataFrame, postal_col: str, out: str = "dept_code") -> DataFrame:
    return df.withColumn(out, department_of(postal_col))


def geolocated_rows(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    return df.dropna(subset=[lat, lon])


def assign_row_ids(df: DataFrame, order: list[Column], id_col: str = "id") -> DataFrame:
    """Consecutive ids 1..n in ``order`` (make the order total for stable ids)."""
    return number_in_order(df, order, id_col=id_col)


def stride_sample(df: DataFrame, every: int, id_col: str = "id") -> DataFrame:
    """Rows at 0-based positions 0, every, 2*every, ... of a table numbered from 1 in ``id_col``."""
    return df.where((F.col(id_col) - 1) % every == 0)


def first_rows(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first n rows in ``order``: a take-ordered plan keeping n rows per task."""
    return df.orderBy(*order).limit(n)


def document_lookup(docs: DataFrame, key: str, order: list[str], values: list[str] | None = None) -> DataFrame:
    """First document per key in ``order`` (ascending), optionally for the given key values only.

    Uses ``min`` over an ordered struct, which aggregates partially per task
    instead of sorting each key's documents.
    """
    rows = docs.where(F.col(key).isNotNull())
    if values is not None:
        rows = rows.where(F.col(key).isin(values))
    others = [c for c in docs.columns if c != key and c not in order]
    best = F.min(F.struct(*order, *others)).alias("_first")
    return rows.groupBy(key).agg(best).select(key, *[F.col(f"_first.{c}").alias(c) for c in [*order, *others]])


def constraint_violations(df: DataFrame, unique: str, required: list[str]) -> DataFrame:
    """(key, rule, lines) for keys on several lines and for missing required values."""
    per_key = df.groupBy(unique).agg(
        F.count(F.lit(1)).alias("_all"), *[F.count_if(F.col(c).isNull()).alias(f"_no_{c}") for c in required]
    )
    rules = [
        F.struct(F.lit("duplicate_key").alias("rule"), F.col("_all").alias("lines"),
                 (F.col(unique).isNotNull() & (F.col("_all") > 1)).alias("broken")),
        F.struct(F.lit(f"missing_{unique}").alias("rule"), F.col("_all").alias("lines"),
                 F.col(unique).isNull().alias("broken")),
    ] + [
        F.struct(F.lit(f"missing_{c}").alias("rule"), F.col(f"_no_{c}").alias("lines"),
                 (F.col(unique).isNotNull() & (F.col(f"_no_{c}") > 0)).alias("broken"))
        for c in required
    ]
    return (
        per_key.select(unique, F.explode(F.array(*rules)).alias("r"))
        .where("r.broken")
        .select(unique, F.col("r.rule").alias("rule"), F.col("r.lines").cast("long").alias("lines"))
    )


def ranked_within(df: DataFrame, groups: list[str], order: list[Column], k: int, out: str = "position") -> DataFrame:
    """The first k rows of each group in ``order``, numbered 1..k.

    Spark plans a per-task group limit before the shuffle, so a large group
    sends at most k rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(out, position).where(F.col(out) <= k)
