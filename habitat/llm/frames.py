"""Small helpers for operators that carry a caller's columns along."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitat.sources.storage import ensure_checkpoint_dir

_PIECE = 1 << 14
_FIRST_SUMS = 64


def fresh_prefix(df: DataFrame) -> str:
    """A name prefix that no column of ``df`` begins with."""
    prefix = "_"
    while any(c.startswith(prefix) for c in df.columns):
        prefix += "_"
    return prefix


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def shard_count(spark: SparkSession, total: int | None, size: int) -> int:
    """Number of shards of about ``size`` that hold ``total``, at least one per shuffle partition."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(total or 0) // size), 1)


def summed_over_tasks(rows: DataFrame, table_of: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """Sum of the tables of ``size`` numbers that ``table_of`` makes of the rows of each task.

    Tables travel in pieces and are added in two steps, so neither one task nor
    the driver ever holds the tables of all tasks. Whole numbers add up exactly.
    """
    schema = "task int, piece int, whole boolean, numbers binary"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = table_of(batches)
        for piece, start in enumerate(range(0, size, _PIECE)):
            yield _piece(piece, table[start : start + _PIECE])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, whole, numbers in zip(*(batch.column(c).to_pylist() for c in ("piece", "whole", "numbers"))):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(numbers, np.int64 if whole else np.float64)
        for piece, numbers in sums.items():
            yield _piece(piece, numbers)

    sent = rows.mapInArrow(send, schema).withColumn("task", F.spark_partition_id() % _FIRST_SUMS)
    added = sent.repartition("task", "piece").mapInArrow(add, schema).repartition("piece").mapInArrow(add, schema)
    pieces = sorted(added.collect(), key=lambda r: r["piece"])
    return np.concatenate([np.frombuffer(r["numbers"], np.int64 if r["whole"] else np.float64) for r in pieces] or [np.zeros(size)])


def _piece(piece: int, numbers: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([0], pa.int32()), pa.array([piece], pa.int32()), pa.array([numbers.dtype.kind == "i"]), pa.array([numbers.tobytes()])]
    return pa.RecordBatch.from_arrays(columns, ["task", "piece", "whole", "numbers"])
