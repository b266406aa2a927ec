"""Exact nearest-rank percentiles per group, safe for groups of any size.

The p-th percentile of n values is the value at 1-based position
ceil(p/100 * n). Values are first counted per (group, value) with partial
aggregation, so repeated values collapse before any shuffle. A group with no
more of these rows than half a task's share is then ordered by one task.

The rows of larger groups are range-partitioned on (group, value), which spreads
each of them over many tasks. Each task keeps running counts of its own slice of
a group; a small table of per-(task, group) totals, one row per slice, gives each
slice its offset, so every row learns its exact position within its group.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitat.sources.storage import ensure_checkpoint_dir


def group_positions(df: DataFrame, groups: list[str], value: str, partitions: int | None = None) -> DataFrame:
    """Distinct (group, value) rows with ``_c`` (repeats), ``_upto`` (running count) and ``_n`` (group size)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    counted = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c")).checkpoint()
    # Structs with equal fields are equal, NULL or not.
    group = F.struct(*groups)
    sizes = counted.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    tasks = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = (sizes.agg(F.sum("_rows")).first()[0] or 0) / tasks
    # No more than two groups per task can be that large, however many rows there are.
    large = F.broadcast(sizes.where(F.col("_rows") > share / 2))
    is_large = group == F.col("_group")
    ordered = Window.partitionBy(*groups).orderBy(value)
    whole = counted.join(large, is_large, "left_anti").select(
        "*",
        F.sum("_c").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
        F.sum("_c").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"),
    )
    if large.isEmpty():
        return whole
    return whole.unionByName(_sliced_positions(counted.join(large, is_large, "left_semi"), groups, value, partitions))


def _sliced_positions(counted: DataFrame, groups: list[str], value: str, partitions: int | None) -> DataFrame:
    """The positions of ``counted`` rows whose groups are too large for one task."""
    order = [F.col(g).asc_nulls_first() for g in groups] + [F.col(value).asc()]
    ranged = counted.repartitionByRange(partitions, *order) if partitions else counted.repartitionByRange(*order)
    # With one key for a slice, the join below needs no other partitioning than the window.
    ranged = ranged.select(F.struct(F.spark_partition_id().alias("part"), *groups).alias("_slice"), value, "_c")
    # Materialize once so every consumer sees the same slice of each group.
    ranged = ranged.checkpoint()
    running = Window.partitionBy("_slice").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum("_c").over(running))
    # One row per (task, group) slice: at most groups + tasks rows.
    totals = ranged.groupBy("_slice").agg(F.sum("_c").alias("_total"))
    group = Window.partitionBy(*(F.col(f"_slice.{g}") for g in groups))
    earlier = group.orderBy("_slice.part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice",
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_total").over(group).alias("_n"),
    )
    return local.join(offsets, "_slice").select(
        *(F.col(f"_slice.{g}").alias(g) for g in groups), value, "_c", (F.col("_before") + F.col("_local")).alias("_upto"), "_n"
    )


def nearest_rank(
    df: DataFrame,
    groups: list[str],
    value: str,
    percents: dict[str, int],
    count_col: str = "lines",
) -> DataFrame:
    """One row per group with its row count and one column per named percentile."""
    ranked = group_positions(df, groups, value)
    # ceil(p * n / 100) in exact integer arithmetic.
    targets = {name: F.expr(f"(_n * {int(p)} + 99) div 100") for name, p in percents.items()}
    hits = {name: (F.col("_upto") - F.col("_c") < target) & (target <= F.col("_upto")) for name, target in targets.items()}
    # Grouping needs memory of its own, so the few rows picked first leave the tasks that hold whole groups.
    picked = ranked.where(reduce(or_, hits.values())).repartition(*groups, "_n")
    picks = [F.max(F.when(hit, F.col(value))).alias(name) for name, hit in hits.items()]
    return picked.groupBy(*groups, F.col("_n").alias(count_col)).agg(*picks)
