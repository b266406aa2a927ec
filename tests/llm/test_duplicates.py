"""Near duplicates, repeated passages and benchmark passages against brute force."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from habitat.llm import decontaminate, jaccard, repeats
from habitat.llm.words import text_runs

DOCUMENT = "doc_id bigint, text string, _shard string"
ODD = [(1000, None), (1001, ""), (1002, " \n"), (1003, "a"), (1004, "A b"), (1005, "a"), (1006, "é" * 60)]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], DOCUMENT)


def brute_groups(rows, length, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        size = min(length, len(words))
        sets[i] = {tuple(words[j : j + size]) for j in range(len(words) - size + 1)} if size else set()
    group = {i: i for i in sets}
    changed = True
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


def near_copies(seed=5):
    pick = random.Random(seed)
    rows = []
    for size in (5, 20, 60, 150):
        base = [f"w{pick.randrange(40)}" for _ in range(size)]
        for copy in range(30):
            words = list(base)
            for _ in range(pick.randrange(6)):
                words[pick.randrange(size)] = f"w{pick.randrange(40)}"
            rows.append((len(rows), " ".join(words).upper() if copy % 2 else "  ".join(words)))
    return rows + ODD


def test_index_lists_of_several_sets_are_found_from_packed_hashes(spark):
    rows = near_copies()
    texts = frame(spark, rows).selectExpr("doc_id as doc", "text")
    everything = np.full(1 << 10, 255, np.uint8)
    held = {}
    for _, offsets, data in text_runs(pa.array([text for _, text in rows])):
        lists = jaccard.block_lists(*jaccard.shingle_sets(offsets, data, 3), 80)
        for name in lists.values.to_pylist():
            held[name] = held.get(name, 0) + 1
    found = jaccard._lists_of_several(texts, everything, 3, 80)
    assert sorted(r["list"] for r in found.collect()) == sorted(name % (1 << 32) for name, sets in held.items() if sets > 1)


def test_linked_sets_keep_a_common_index_list():
    texts = [text for _, text in near_copies(7)]
    _, offsets, data = next(text_runs(pa.array(texts)))
    hashes, bounds = jaccard.shingle_sets(offsets, data, 1)
    sets = [set(hashes[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])]
    lists = jaccard.block_lists(hashes, bounds, 70, lambda names: 1 + names % np.uint64(3)).to_pylist()
    everywhere = jaccard.block_lists(hashes, bounds, 70).to_pylist()
    assert sum(map(len, lists)) < sum(map(len, everywhere))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 70 * len(sets[a] | sets[b]):
            assert set(lists[a]) & set(lists[b])


def test_a_common_passage_brings_few_sets_together(spark):
    # Made-up texts: a seventh of each is the same.
    pick = random.Random(3)
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(i, passage + "".join(f" w{pick.randrange(10**6)}" for _ in range(240))) for i in range(300)]
    texts = frame(spark, rows).selectExpr("doc_id as doc", "text")
    everything = np.full(1 << 10, 255, np.uint8)
    several = jaccard._lists_of_several(texts, everything, 3, 80)
    assert several.count() > 0
    assert jaccard._index_lists(texts, everything, 3, 80, several).select("set").distinct().count() < 60


def test_many_lists_travel_in_few_bytes():
    lists = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 50_000)
    packed = jaccard._packed_by_bucket(np.concatenate([lists, np.repeat(lists[:1], 1000)]), 7)
    assert packed.num_rows == 7
    assert sum(map(len, packed.column("halves").to_pylist())) == 4 * 50_001


@pytest.mark.parametrize("small_family", [256, 3])
def test_groups_equal_brute_force(spark, monkeypatch, small_family):
    monkeypatch.setattr(jaccard, "SMALL_FAMILY", small_family)
    rows = near_copies()
    found = jaccard.similar_groups(frame(spark, rows), shingle_words=3, min_percent=90).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_groups(rows, 3, 90)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text), (1, text), (1, text), (2, text + " more"), (7, "other words here"), (8, None)]
    kept = jaccard.one_per_group(frame(spark, rows))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 7, 8]
    assert kept.columns == ["doc_id", "text", "_shard"]


def mixed_passages():
    pick = random.Random(3)
    parts = ["".join(pick.choice("abé \n") for _ in range(pick.randrange(45, 140))) for _ in range(12)]
    parts += ["ab" * 60, "a" * 99]
    return [(i * 3 - 20, "".join(pick.choice(parts) for _ in range(pick.randrange(6)))) for i in range(150)] + ODD


def common_line(count=1500):
    """Texts that differ but for one line; some also repeat the words next to it."""
    pick = random.Random(4)

    def words():
        return "".join(pick.choice("abcdefgh ") for _ in range(60))

    near = [words() for _ in range(40)]
    line = "\nall rights reserved by the owner of this page\n"
    return [(i, (pick.choice(near) if i % 5 == 0 else words()) + line + words()) for i in range(count)]


@pytest.mark.parametrize("passages", [mixed_passages, common_line])
def test_removed_bytes_equal_brute_force(spark, passages):
    rows = passages()
    first, size = {}, repeats.LENGTH
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for p in range(len(text) - size + 1):
            first[text[p : p + size]] = min(first.get(text[p : p + size], i), i)
    expected = {}
    for i, text in texts:
        gone = bytearray(len(text))
        for p in range(len(text) - size + 1):
            if first[text[p : p + size]] < i:
                gone[p : p + size] = b"\1" * size
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        left = bytes(b for b, g in zip(text, gone) if not g)
        expected[i] = (len(text), sum(gone), spans, sha256(left).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in repeats.removal_report(frame(spark, rows)).collect()} == expected


def test_a_common_line_spreads_over_tasks():
    rows, buckets = common_line(6000), 50
    shards = [pa.table({"doc": [i for i, _ in part], "text": [t for _, t in part]}) for part in (rows[::2], rows[1::2])]
    lists = pa.concat_tables([repeats._anchor_lists(shard, n, buckets) for n, shard in enumerate(shards)])
    by_bucket = [lists.filter(pa.compute.equal(lists["bucket"], b)) for b in range(buckets)]
    flags = pa.concat_tables([repeats._shared_anchors(part) for part in by_bucket if len(part)])
    load = np.zeros(buckets)
    for n, shard in enumerate(shards):
        sent = repeats._stretch_lists(shard, flags.filter(pa.compute.equal(flags["shard"], n)), n, buckets)
        for row in sent.to_pylist():
            load[row["bucket"]] += sum(len(v) for v in row.values() if isinstance(v, bytes))
    assert load.max() < 3 * load.mean()


def test_texts_that_share_only_an_anchor_leave_the_merge_early(monkeypatch):
    count, strings = 2000, 35
    texts = np.random.default_rng(5).integers(97, 123, (count, strings + repeats.LENGTH - 1), np.uint8)
    texts[:, 34:50] = np.frombuffer(b"all rights reser", np.uint8)
    columns = {
        "anchors": np.zeros(count, np.uint32),
        "contents": np.arange(count, dtype=np.uint64),
        "counts": np.full(count, strings, np.uint8),
        "ids": np.arange(count),
        "texts": texts,
    }
    sizes, argsort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda a, **how: sizes.append(len(a)) or argsort(a, **how))
    merged = repeats._merged(pa.table({"shard": [0], "bucket": [0], **{k: [v.tobytes()] for k, v in columns.items()}}))
    assert (repeats._unpacked(merged["runs"][0].as_py()) == np.repeat(np.arange(count), strings)).all()
    assert sum(sizes) < 10 * count * strings


def test_whole_characters_stay_readable(spark):
    shared = "é" * 40
    rows = [(1, "x" + shared), (2, "ab" + shared + "c")]
    found = repeats.remove_repeats(frame(spark, rows), whole_characters=True).collect()
    assert {r["doc_id"]: r["kept"].decode() for r in found} == {1: "x" + shared, 2: "abc"}


def test_benchmark_words_equal_brute_force(spark):
    pick = random.Random(1)
    items = [(i, " ".join(pick.choice("abcde") for _ in range(n))) for i, n in enumerate([3, 12, 15, 30, 10])]
    items += [(77, None), (78, "..."), (79, items[1][1].upper())]
    rows = [(i, ". ".join(pick.choice([items[1][1], items[2][1], "x y", "a b c d"]) for _ in range(4))) for i in range(40)]
    rows += ODD
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for i, text in items:
        words = re.findall(pattern, lower(text))
        size = min(10, len(words))
        for j in range(len(words) - size + 1) if size else ():
            windows.setdefault(tuple(words[j : j + size]), set()).add(str(i))
    expected = {}
    for i, text in rows:
        words, hit, found = re.findall(pattern, lower(text)), set(), set()
        for window, ids in windows.items():
            for j in range(len(words) - len(window) + 1):
                if tuple(words[j : j + len(window)]) == window:
                    hit.update(range(j, j + len(window)))
                    found |= ids
        expected[i] = (len(words), len(hit), sorted(found), bool(hit))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontaminate.benchmark_hits(frame(spark, rows), benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) for r in got} == expected


def test_empty_tables(spark):
    none = frame(spark, [(1, "a")]).where("false")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert jaccard.similar_groups(none).count() == 0
    assert repeats.removal_report(none).count() == 0
    assert decontaminate.contamination_report(none, benchmark).count() == 0
    assert decontaminate.without_contaminated(frame(spark, ODD), benchmark).count() == len(ODD)
