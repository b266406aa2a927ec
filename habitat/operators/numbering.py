"""Consecutive row numbers over a whole table without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the sort key (Spark samples the key, so a
hot key value is spread by the following columns), sorted within each range,
and numbered as partition offset + position in partition. Only the per-
partition counts, one row per partition, travel to a tiny prefix sum, so
numbering scales with the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitat.sources.storage import ensure_checkpoint_dir

# monotonically_increasing_id keeps the partition index above bit 33.
_PARTITION_SHIFT = 33

# Rows that one task sorts when a table is numbered by its content.
ROWS_PER_TASK = 1_000_000
_HASH_BITS = 64
_RANGE_BITS = 16


def _with_offsets(tagged: DataFrame, id_col: str, total_col: str | None) -> DataFrame:
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: the prefix sum runs on a table bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    if total_col:
        offsets = offsets.withColumn(total_col, F.sum("_rows").over(Window.partitionBy()))
    keep = ["_part", "_start"] + ([total_col] if total_col else [])
    numbered = tagged.join(F.broadcast(offsets.select(*keep)), "_part")
    position = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
    return numbered.withColumn(id_col, F.col("_start") + position + 1).drop("_part", "_mid", "_start")


def number_in_order(
    df: DataFrame,
    order: list[Column],
    id_col: str = "id",
    total_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = 1-based position of each row in ``order``.

    Rows tied on every sort column get adjacent numbers in an unspecified
    order. The sorted, tagged rows are checkpointed once so that the counts
    and the rows come from the same materialization, even if tasks rerun.
    With ``total_col`` the row count of the whole table is added as well.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Without an explicit count Spark picks the shuffle partitions and adaptive
    # execution may merge neighbouring ranges, which keeps them in order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order)
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    return _with_offsets(tagged, id_col, total_col)


def number_copies(df: DataFrame, key: str, out: str = "copy") -> DataFrame:
    """Add ``out`` = 1, 2, ... for the rows that share ``key``, in any order.

    Each task numbers its own rows and adds those of earlier tasks, so one very
    frequent key is spread over as many tasks as hold it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = tagged.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = counts.select(key, "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(key, "_part").orderBy("_part"))
    # There are nearly as many counts as rows, whatever Spark expects of their size: too many to broadcast.
    numbered = tagged.withColumn("_within", within).join(before.hint("merge"), [key, "_part"])
    return numbered.select(*df.columns, (F.col("_before") + F.col("_within")).alias(out))


def number_by_content(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Add distinct ids 1..n that depend on the rows alone, not on files, partitions or cores.

    Rows are ordered by a hash of all columns, then by the columns, so only
    equal rows can swap their ids. Hashes are spread evenly, so each of many equal
    ranges of them is sorted by itself and begins after the rows counted in those
    before it. The number of tasks grows with the rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    content = F.xxhash64(*df.columns)
    span = F.shiftright(content, _HASH_BITS - _RANGE_BITS)
    counts = df.groupBy(span.alias("_range")).agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // ROWS_PER_TASK))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy("_hash", *df.columns))
    ranged = df.withColumns({"_hash": content, "_range": span}).repartition(tasks, "_range")
    numbered = ranged.withColumn("_place", place).join(F.broadcast(starts), "_range")
    return numbered.select(*df.columns, (F.col("_start") + F.col("_place")).alias(id_col))
