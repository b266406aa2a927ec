"""Distributed operators checked against brute-force Python on rows built here."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from habitat.operators import components, numbering
from habitat.operators.components import bipartite_components
from habitat.operators.membership import hash_bitmap, may_contain, maybe_repeated
from habitat.operators.numbering import number_by_content, number_in_order
from habitat.operators.percentiles import group_positions, nearest_rank


def test_ordered_numbers_are_consecutive_and_follow_the_order(spark):
    rnd = random.Random(7)
    # One key holds a third of the rows, as a hot key would.
    rows = [("hot" if i % 3 == 0 else f"k{rnd.randint(0, 50)}", rnd.randint(0, 5), None if i % 17 == 0 else i % 11)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, a int, b int").repartition(5)
    order = [F.col("k").asc_nulls_first(), F.col("a").desc(), F.col("b").asc_nulls_first()]
    got = number_in_order(df, order, total_col="n", partitions=7).collect()
    assert sorted(r["id"] for r in got) == list(range(1, 3001))
    assert {r["n"] for r in got} == {3000}
    by_id = [(-1 if r["b"] is None else r["b"], r) for r in sorted(got, key=lambda r: r["id"])]
    keys = [(r["k"], -r["a"], b) for b, r in by_id]
    assert keys == sorted(keys)


def test_unordered_numbers_are_distinct(spark):
    df = spark.range(0, 1234, numPartitions=6)
    ids = [r["id"] for r in number_by_content(df.withColumnRenamed("id", "x")).collect()]
    assert sorted(ids) == list(range(1, 1235))


def test_nearest_rank_matches_brute_force(spark):
    rnd = random.Random(3)
    # Group "a" holds most rows, so its values span several range partitions.
    rows = [(rnd.choice("aaaabc"), float(rnd.randint(0, 400))) for _ in range(2000)] + [("d", 5.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in nearest_rank(df, ["g"], "v", {"p10": 10, "p50": 50, "p90": 90}).collect()}
    for g in ["a", "b", "c", "d", None]:
        values = sorted(v for k, v in rows if k == g)
        n = len(values)
        for name, p in (("p10", 10), ("p50", 50), ("p90", 90)):
            assert got[g][name] == values[math.ceil(p * n / 100) - 1]
        assert got[g]["lines"] == n


def test_positions_keep_null_groups_null_values_and_repeats(spark):
    # With 2 tasks the group "big" is cut into slices and the others stay whole.
    rows = [("big", "x", i % 70) for i in range(200)] + [("big", "x", None)] * 2
    rows += [(None, "x", 3), (None, None, 5), (None, None, None), (None, None, 5), ("a", None, 1)]
    got = {}
    for r in group_positions(spark.createDataFrame(rows, "g string, h string, v int"), ["g", "h"], "v", 2).collect():
        got.setdefault((r["g"], r["h"]), []).append((r["_upto"], r["v"], r["_c"], r["_n"]))
    for group in {(g, h) for g, h, _ in rows}:
        values = sorted((v for g, h, v in rows if (g, h) == group), key=lambda v: (v is not None, v))
        last = {v: i for i, v in enumerate(values, 1)}
        assert sorted(got.pop(group)) == [(i, v, values.count(v), len(values)) for v, i in last.items()]
    assert not got


def test_groups_of_a_common_size_are_moved_once_after_counting(spark):
    df = spark.range(4000).select((F.col("id") % 400).alias("g"), F.col("id").alias("v"))
    plan = group_positions(df, ["g"], "v")._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moved) == 1


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(f"p{rnd.randint(0, 60)}", f"i{rnd.randint(0, 60)}") for _ in range(80)] + [("p99", None)]
    df = spark.createDataFrame(edges, "p string, i string")
    got = {r["p"]: r["label"] for r in bipartite_components(df, "p", "i").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for p, i in edges:
        if i is not None:
            a, b = find(("p", p)), find(("i", i))
            if a != b:
                parent[a] = b
    groups = {}
    for p, i in edges:
        if i is not None:
            groups.setdefault(find(("p", p)), set()).add(p)
    expected = {p: min(members) for members in groups.values() for p in members}
    assert got == expected


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    names = list(range(1000))
    random.Random(1).shuffle(names)
    rounds, step = [], components.star_round
    monkeypatch.setattr(components, "star_round", lambda links: rounds.append(1) or step(links))
    chain = spark.createDataFrame(list(zip(names, names[1:])), "a int, b int")
    found = components.connected_components(chain, "a", "b").collect()
    assert {(r["node"], r["component"]) for r in found} == {(n, 0) for n in names}
    assert len(rounds) <= 24


def test_content_ids_do_not_depend_on_partitions(spark):
    df = spark.createDataFrame([(i % 7, str(i % 11)) for i in range(200)], "a int, b string")
    numbered = [sorted(map(tuple, number_by_content(df.repartition(n)).collect())) for n in (1, 5)]
    assert numbered[0] == numbered[1]


def test_numbering_by_content_takes_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_PER_TASK", 10)
    found = number_by_content(spark.range(3000).withColumnRenamed("id", "x"))
    assert found.rdd.getNumPartitions() == 300
    assert sorted(r["id"] for r in found.collect()) == list(range(1, 3001))


def test_a_bitmap_of_few_keys_is_small_and_misses_none(spark):
    keys = spark.range(-500, 500).select(F.xxhash64("id").alias("key"))
    bitmap = hash_bitmap(keys, F.col("key"))
    assert len(bitmap) < 1 << 16
    assert may_contain(bitmap, np.array([r["key"] for r in keys.collect()])).all()
    assert may_contain(bitmap, np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 1000)).sum() < 50


def test_only_repeated_rows_are_taken_for_repeated(spark):
    row = (F.col("id") % 900).alias("a"), F.when(F.col("id") % 900 > 4, "x").alias("b")
    rows = spark.range(905).select(*row)
    found = [r["a"] for r in rows.where(maybe_repeated(rows)).collect()]
    assert sorted(found) == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]
