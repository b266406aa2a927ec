"""Exact Jaccard self-join of documents on word shingles, up to connected groups.

The join uses relations between sets at two levels.

*Index lists.* The order of all shingle hashes is cut into position blocks, one
more than the number of shingles in which two sets of a size class may differ.
Linked sets then agree on the whole content of at least one block, so a set is
listed under the content of its blocks, and a list skips every set that differs
anywhere in its block. There are some more blocks than that, so linked sets are
together in several lists. A set can therefore stay out of all but one of as many
of its lists, the longest ones, and sets that only share a passage seldom meet.

*Counts.* Each set also has a sketch, the counts of its shingles in equal ranges
of hashes. The counts of two sets differ by no more than the sets do, so sets
that only share a passage are told apart before their contents are fetched.

*Answers.* The sets that meet in lists form families around one leader. A
family is described by a centre (what most members hold), and each set by its
differences from the centre. By the triangle inequality these differences give
the answers of a set from those of the member nearest to the centre: whatever
can link without sharing a difference links to that member. Sets that share a
difference, at most half of the family each time, form smaller families of
their own, until none is left. So no link is lost, though no family is ever
expanded into pairs, and equal sets count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitat.llm.frames import fresh_prefix, materialized, shard_count
from habitat.llm.words import mixed, not_white, sequence_hashes, split_words, text_runs
from habitat.operators.components import connected_components
from habitat.operators.membership import hash_bitmap, likely_among, may_contain, maybe_among

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Families of at most so many sets are compared within one task.
SMALL_FAMILY = 256
# Sketches are compared within one task for families of up to so many, and so many ranges in all for its pairs of sets.
SKETCHED_FAMILY = 2048
_SKETCH_WORK = 1 << 31
# Index lists of so many sets are long: sets stay out of them first.
LONG_LIST = 8

_BLOCK_ITEMS = 1 << 14
_CLASS_GROWTH = 1.25
_BUCKET_BYTES = 8 << 20
_PACKED_LISTS = 1 << 20


def shingle_sets(offsets: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one text after another, and the offsets of the texts."""
    words = split_words(offsets, data, not_white())
    firsts, text = words.windows(length)
    hashes = sequence_hashes(words.hashes, firsts, length)
    counts = np.diff(words.offsets)
    for size in range(1, length):
        short = np.flatnonzero(counts == size)
        hashes = np.concatenate([hashes, sequence_hashes(words.hashes, words.offsets[:-1][short], size)])
        text = np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(offsets)))


def set_ids(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit identity for each set; equal sets have equal ones."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mixed(hashes), out=sums[1:])
    return mixed(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def count_sketches(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """For each set, how many shingles lie in each of 2^k equal ranges of hashes, one or two on average.

    Counts above 255 are written as 255, which only brings sketches closer.
    """
    sizes = np.diff(offsets)
    bits = np.ceil(np.log2(np.maximum(sizes, 2) / 2)).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(1 << bits)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = hashes >> np.uint64(1) >> (63 - bits).astype(np.uint64)[owner]
    counts = np.bincount(starts[owner] + place.astype(np.int64), minlength=starts[-1])
    held = np.minimum(counts, 255).astype(np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(held)])


class SizeClasses:
    """Classes of set sizes, with the number of position blocks that each needs."""

    def __init__(self, percent: int, largest: int):
        tops = [1]
        while tops[-1] * 100 < largest * 100 // percent * 100 + 100:
            tops.append(int(tops[-1] * _CLASS_GROWTH) + 1)
        self.percent = percent
        self.tops = np.array(tops)
        # Most differences of linked sets, and more blocks than that: so many agree at least.
        most = 2 * self.tops * (100 - percent) // (100 + percent)
        self.agreeing = 1 + most // 8
        self.blocks = most + self.agreeing

    def of(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last class in which sets of these sizes can meet a linked set at least as large."""
        return np.searchsorted(self.tops, sizes), np.searchsorted(self.tops, sizes * 100 // self.percent)


def block_lists(
    hashes: np.ndarray, offsets: np.ndarray, percent: int, length_of: Callable[[np.ndarray], np.ndarray] | None = None
) -> pa.ListArray:
    """For each set, the index lists it belongs to: hashes of (class, block, content of the block).

    With ``length_of``, which tells 0 for lists of a single set and more for
    longer ones, only those of several sets are given, without the longest ones
    that no link needs.
    """
    sizes = np.diff(offsets)
    classes = SizeClasses(percent, int(sizes.max(initial=1)))
    first, last = classes.of(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mixed(hashes ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
    found, owners = [], []
    for step in range(int((last - first).max(initial=0)) + 1):
        cls = first + step
        blocks = np.where((cls <= last) & (sizes > 0), classes.blocks[np.minimum(cls, len(classes.tops) - 1)], 0)
        ends = np.cumsum(blocks)
        place = (hashes >> np.uint64(32)) * blocks[owner].astype(np.uint64) >> np.uint64(32)
        key = place.astype(np.int64) + (ends - blocks)[owner]
        live = blocks[owner] > 0
        spots = np.flatnonzero(live)
        cut = np.searchsorted(key[spots], np.arange(ends[-1] + 1 if len(ends) else 1))
        cut = np.append(spots, len(hashes))[cut]
        holder = np.repeat(np.arange(len(sizes)), blocks)
        # A set's last block ends where the set ends, whatever sets without blocks follow it.
        stop = np.minimum(cut[1:], offsets[1:][holder])
        start = np.minimum(cut[:-1], stop)
        number = np.arange(len(holder)) - np.repeat(ends - blocks, blocks)
        # Empty blocks list a set only if all the blocks in which it agrees with another could be empty.
        empty = np.bincount(holder[start == stop], minlength=len(sizes))
        agreeing = classes.agreeing[np.minimum(cls, len(classes.tops) - 1)]
        needed = (start < stop) | (empty >= agreeing)[holder]
        label = mixed(cls[holder].astype(np.uint64) << np.uint64(32) | number.astype(np.uint64))
        lists, holder = mixed(sums[stop] - sums[start] + label)[needed], holder[needed]
        if length_of:
            # Linked sets share so many lists and one more, as empty blocks may be among those in which they agree.
            spare = np.where(empty < agreeing, agreeing - empty - 1, 0)
            lists, holder = _without_longest(lists, holder, length_of(lists), spare)
        found.append(lists)
        owners.append(holder)
    owners_all = np.concatenate(owners)
    order = np.argsort(owners_all, kind="stable")
    starts = np.searchsorted(owners_all[order], np.arange(len(sizes) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(found)[order].view(np.int64)))


def _without_longest(
    lists: np.ndarray, holder: np.ndarray, length: np.ndarray, spare: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The lists with a ``length``, and their holders, without the last ``spare`` ones of each holder.

    All holders put lists in the same order, the shortest first. So of the lists
    that two of them share, both keep the first one unless all of them are spare.
    """
    several = np.flatnonzero(length)
    order = several[np.lexsort((lists[several], length[several], holder[several]))]
    lists, holder = lists[order], holder[order]
    ends = np.cumsum(np.bincount(holder, minlength=len(spare)))
    kept = np.arange(len(holder)) < (ends - spare)[holder]
    return lists[kept], holder[kept]


def _packed_by_bucket(lists: np.ndarray, buckets: int) -> pa.RecordBatch:
    """The second half of each list's hash, packed by ``bucket``, which its first half tells; at most two of each list."""
    lists = np.sort(lists.view(np.uint64))
    several = np.ones(len(lists), bool)
    several[2:] = lists[2:] != lists[:-2]
    lists = lists[several]
    bounds = np.searchsorted((lists >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))
    full, halves = np.flatnonzero(np.diff(bounds)), lists.astype(np.uint32)
    packed = [halves[bounds[b] : bounds[b + 1]].tobytes() for b in full]
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(packed, pa.binary())], ["bucket", "halves"])


def _repeated(bucket: pa.Table) -> pa.Table:
    """What occurs more than once in a bucket, and how often."""
    halves, copies = np.unique(np.frombuffer(b"".join(bucket.column("halves").to_pylist()), np.uint32), return_counts=True)
    return pa.table({"list": halves[copies > 1].astype(np.int64), "copies": copies[copies > 1]})


def _lists_of_several(documents: DataFrame, firsts: np.ndarray, length: int, percent: int) -> DataFrame:
    """(``list``, ``copies``) with the second half of the hash of every index list that has several sets.

    ``copies`` grows with the number of sets but may stay behind it.

    Nearly all lists have one set, and there are about as many as shingles. So
    they travel as packed halves of hashes, not as rows. A list that is taken
    for another's copy does no harm: it is looked at again with its sets.
    """
    read = documents.sparkSession.sparkContext.broadcast(firsts)
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0]
    buckets = shard_count(documents.sparkSession, total, _BUCKET_BYTES)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            batch = batch.filter(pa.array(may_contain(read.value, batch.column("doc").to_numpy())))
            for _, offsets, data in text_runs(batch.column("text")):
                held.append(block_lists(*shingle_sets(offsets, data, length), percent).values.to_numpy())
                size += len(held[-1])
                if size >= _PACKED_LISTS:
                    yield _packed_by_bucket(np.concatenate(held), buckets)
                    held, size = [], 0
        if size:
            yield _packed_by_bucket(np.concatenate(held), buckets)

    found = documents.select(F.xxhash64("doc").alias("doc"), "text").mapInArrow(scan, "bucket int, halves binary")
    return found.groupBy("bucket").applyInArrow(_repeated, "list bigint, copies bigint")


def _index_lists(documents: DataFrame, firsts: np.ndarray, length: int, percent: int, among: DataFrame) -> DataFrame:
    """(``set``, ``list``) of the sets and index lists in which all linked ones meet; only of lists that may be ``among`` those given.

    Copies of a text are in the same lists, so documents that the bitmap of
    ``firsts`` rules out are passed over.
    """
    context = documents.sparkSession.sparkContext
    read = context.broadcast(firsts)
    wanted = context.broadcast(hash_bitmap(among, F.col("list"), among.count()))
    long = context.broadcast(hash_bitmap(among.where(F.col("copies") >= LONG_LIST), F.col("list")))

    def length_of(lists: np.ndarray) -> np.ndarray:
        values = lists.view(np.int64)
        several = may_contain(wanted.value, values)
        return several + (several & may_contain(long.value, values)).astype(np.int8)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_contain(read.value, batch.column("doc").to_numpy())))
            for _, offsets, data in text_runs(batch.column("text")):
                hashes, bounds = shingle_sets(offsets, data, length)
                lists = block_lists(hashes, bounds, percent, length_of)
                yield pa.RecordBatch.from_arrays([pa.array(set_ids(hashes, bounds)), lists], ["set", "lists"])

    found = documents.select(F.xxhash64("doc").alias("doc"), "text").mapInArrow(scan, "set bigint, lists array<bigint>")
    return found.select("set", F.explode("lists").alias("list"))


def _profiles(documents: DataFrame, length: int) -> DataFrame:
    """(``doc``, ``size``, ``set``, ``sketch``) of each document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_runs(batch.column("text")):
                hashes, bounds = shingle_sets(offsets, data, length)
                ids = pa.array(set_ids(hashes, bounds))
                docs = batch.column("doc").slice(row, len(ids))
                columns = [docs, pa.array(np.diff(bounds)), ids, count_sketches(hashes, bounds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "size", "set", "sketch"])

    kind = documents.schema["doc"].dataType.simpleString()
    return documents.mapInArrow(scan, f"doc {kind}, size bigint, set bigint, sketch binary")


def _contents(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(``set``, ``size``, ``items``) with the sorted shingle hashes of the ``wanted`` (``doc``, ``set``); repeated rows repeat them."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_runs(batch.column("text")):
                hashes, bounds = shingle_sets(offsets, data, length)
                ids = set_ids(hashes, bounds)
                items = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                meant = batch.column("set").slice(row, len(ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), meant, pa.array(np.diff(bounds)), pa.array(items, pa.binary())],
                    ["set", "meant", "size", "items"],
                )

    rows = likely_among(documents, wanted, "doc").join(wanted, "doc").select("text", "set")
    found = rows.mapInArrow(scan, "set bigint, meant bigint, size bigint, items binary")
    return found.where("set = meant").drop("meant")


def _differences(one: pa.Array, other: pa.Array) -> pa.Array:
    """Shingles in exactly one of two sets."""
    pairs = zip(one.to_pylist(), other.to_pylist())
    apart = [np.setxor1d(np.frombuffer(a, np.int64), np.frombuffer(b, np.int64), True) for a, b in pairs]
    return pa.array(apart, pa.list_(pa.int64()))


def _packed(items: pa.Array) -> pa.Array:
    return pa.array([values.values.to_numpy().tobytes() for values in items], pa.binary())


def _first_connected(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it is connected to."""
    label = np.arange(len(linked))
    while True:
        nearest = np.where(linked, label, len(linked)).min(1)
        if (nearest == label).all():
            return label
        label = nearest


def _possible_links(family: pa.Table, percent: int) -> pa.Table:
    """(``family``, ``set``) of the parts of a family that sketches connect, each named by its smallest set."""
    sets, first = np.unique(family.column("set").to_numpy(), return_index=True)
    sizes = family.column("size").to_numpy()[first]
    held = [np.frombuffer(s, np.uint8) for s in family.column("sketch").take(pa.array(first)).to_pylist()]
    ranges = min(*map(len, held), 1 << (_SKETCH_WORK // len(sets) ** 2).bit_length() - 1)
    apart = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, ranges, _BLOCK_ITEMS):
        stop = min(start + _BLOCK_ITEMS, ranges)
        # Finer sketches are added up to the ranges of the coarsest.
        finer = [len(s) // ranges for s in held]
        counts = np.stack(
            [s[start * f : stop * f].reshape(-1, f).sum(1, dtype=np.int32) for s, f in zip(held, finer)]
        )
        for row in range(len(sets)):
            apart[row] += np.abs(counts - counts[row]).sum(1)
    label = _first_connected(apart * (100 + percent) <= (sizes[:, None] + sizes) * (100 - percent))
    several = np.bincount(label)[label] > 1
    return pa.table({"family": sets[label[several]], "set": sets[several]})


def _possible_families(members: DataFrame, profiles: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """(``family``, ``set``) of smaller families that hold every link of the families ``members``, of at most ``SKETCHED_FAMILY`` sets.

    Families whose sets all lie in one other family are left out.
    """
    asked = materialized(firsts.join(members.select("set").distinct(), "set"))
    sketches = likely_among(profiles, asked, "doc").join(asked, ["doc", "set"]).select("set", "size", "sketch")
    found = members.select("family", "set").join(sketches, "set").groupBy("family")
    parts = found.applyInArrow(lambda t: _possible_links(t, percent), "family bigint, set bigint")
    parts = materialized(parts.distinct())
    lowest = parts.groupBy("set").agg(F.min("family").alias("lowest"))
    own = parts.join(lowest, "set").groupBy("family").agg(F.min("lowest").alias("least"), F.max("lowest").alias("most"))
    return parts.join(own.where("least < most or most = family"), "family", "left_semi")


def _small_family_links(family: pa.Table, percent: int) -> pa.Table:
    """A link from each set to the first one it is connected to, for a family of at most ``SMALL_FAMILY`` sets."""
    sets, first = np.unique(family.column("set").to_numpy(), return_index=True)
    sizes = family.column("size").to_numpy()[first]
    held = [np.frombuffer(h, np.int64) for h in family.column("apart").take(pa.array(first)).to_pylist()]
    counts = np.array([len(h) for h in held])
    _, items = np.unique(np.concatenate(held), return_inverse=True)
    order = np.argsort(items, kind="stable")
    items, holders = items[order], np.repeat(np.arange(len(sets)), counts)[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(items[-1]) + 1 if len(items) else 0, _BLOCK_ITEMS):
        part = slice(*np.searchsorted(items, [start, start + _BLOCK_ITEMS]))
        holds = np.zeros((len(sets), _BLOCK_ITEMS), np.float32)
        holds[holders[part], items[part] - start] = 1
        common += np.rint(holds @ holds.T).astype(np.int64)
    differences = counts[:, None] + counts - 2 * common
    linked = differences * (100 + percent) <= (sizes[:, None] + sizes) * (100 - percent)
    label = _first_connected(linked)
    moved = label != np.arange(len(sets))
    return pa.table({"set": sets[moved], "other": sets[label[moved]]})


def _settled(members: DataFrame, percent: int) -> DataFrame:
    """Links within small families (``family``, ``set``, ``size``, packed ``apart``)."""
    found = members.groupBy("family").applyInArrow(lambda t: _small_family_links(t, percent), "set bigint, other bigint")
    return materialized(found)


def _large_family_links(members: DataFrame, percent: int) -> DataFrame:
    """Links that connect what is linked within families (``family``, ``set``, ``size``, ``apart``).

    ``apart`` holds a set's differences from some set that all of its family
    share. A round moves that centre to what most members hold, links the
    members near it through the nearest one, and regroups the rest by the
    differences they share. Families that have become small are settled at once.
    """
    links = None
    packed = F.arrow_udf(_packed, "binary")
    while True:
        families = members.groupBy("family").agg(F.count("set").alias("members"))
        small = members.join(families.where(F.col("members") <= SMALL_FAMILY), "family", "left_semi")
        settled = _settled(small.withColumn("apart", packed("apart")), percent)
        links = settled if links is None else links.unionByName(settled)
        families = families.where(F.col("members") > SMALL_FAMILY)
        if families.isEmpty():
            return links
        members = members.join(families, "family").drop("members")
        common = (
            members.select("family", F.explode("apart").alias("item"))
            .groupBy("family", "item")
            .agg(F.count("item").alias("holders"))
            .join(families, "family")
            .where("2 * holders > members")
            .groupBy("family")
            .agg(F.collect_list("item").alias("common"))
        )
        centred = members.join(common, "family", "left").withColumn(
            "apart",
            F.when(F.col("common").isNull(), F.col("apart")).otherwise(
                F.concat(F.array_except("apart", "common"), F.array_except("common", "apart"))
            ),
        )
        # Two sets without a shared difference link when their margins add up to at most 0.
        margin = F.size("apart") * (100 + percent) - F.col("size") * (100 - percent)
        centred = materialized(centred.select("family", "set", "size", "apart", margin.alias("margin")))
        nearest = centred.groupBy("family").agg(F.min(F.struct("margin", "set")).alias("nearest"))
        centred = centred.join(nearest, "family").withColumn("near", F.expr("margin + nearest.margin <= 0"))
        near = centred.where("near and set != nearest.set").select("set", F.col("nearest.set").alias("other"))
        links = links.unionByName(near)
        # Linked sets differ in at most ``size * (100 - percent) div percent`` shingles. So of their differences,
        # the rarest first, one more than that must hold a shared one; those of a single set cannot be it.
        items = centred.select("family", "set", "size", "near", F.size("apart").alias("all"), F.explode("apart").alias("item"))
        held = (
            items.groupBy("family", "item")
            .agg(
                F.count("set").alias("holders"),
                F.sum(F.xxhash64("set").cast("decimal(38,0)")).alias("content"),
                F.bool_and("near").alias("linked"),
            )
            .where("holders > 1")
            .select("family", "item", "holders", "linked", F.xxhash64("family", "content", "holders").alias("next"))
        )
        own = Window.partitionBy("family", "set")
        regrouped = (
            items.join(held, ["family", "item"])
            .withColumn("place", F.row_number().over(own.orderBy("holders", "item")) + F.col("all") - F.count("item").over(own))
            .where(f"not linked and place <= size * {100 - percent} div {percent} + 1")
            .select("family", "set", "next")
            .distinct()
        )
        several = regrouped.groupBy("next").agg(F.count("set").alias("members")).where("members > 1")
        members = materialized(
            regrouped.join(several, "next")
            .join(centred, ["family", "set"])
            .select(F.col("next").alias("family"), "set", "size", "apart")
        )


def _with_members(families: DataFrame) -> DataFrame:
    """(``family``, ``set``) with ``members``, the number of sets in the family."""
    return materialized(families.join(families.groupBy("family").agg(F.count("set").alias("members")), "family"))


def similar_groups(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """(``id_col``, ``n_shingles``, ``component_id``) of each document.

    Two documents link when their sets of ``shingle_words``-word shingles have
    100 * intersection >= ``min_percent`` * union; ``component_id`` is the
    smallest id that links reach, the document itself included. Texts with
    fewer words are one shingle. Null, empty and wordless texts have an empty
    set and stay alone; repeated rows are equal documents and each keeps a row.
    """
    texts = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    profiles = materialized(_profiles(texts, shingle_words))
    firsts = profiles.where("size > 0").groupBy("set").agg(F.min("doc").alias("doc"))

    # Most lists have one set. They are sorted out before any sets are moved.
    single = hash_bitmap(firsts, F.xxhash64("doc"))
    several = materialized(_lists_of_several(texts, single, shingle_words, min_percent))
    listed = materialized(_index_lists(texts, single, shingle_words, min_percent, several))
    leaders = listed.groupBy("list").agg(F.min("set").alias("leader"), F.max("set").alias("last")).where("leader < last")
    met = listed.join(leaders.select("list", "leader"), "list").select("leader", "set").distinct()
    met = _with_members(materialized(met.withColumnRenamed("leader", "family")))

    possible = _possible_families(met.where(F.col("members") <= SKETCHED_FAMILY), profiles, firsts, min_percent)
    large = met.where(F.col("members") > SKETCHED_FAMILY).select("family", "set")
    families = _with_members(materialized(possible.unionByName(large).distinct()))
    wanted = materialized(firsts.join(families.select("set").distinct(), "set"))
    contents = materialized(_contents(texts, wanted, shingle_words))
    small = families.where(F.col("members") <= SMALL_FAMILY).join(contents, "set")
    small = small.select("family", "set", "size", F.col("items").alias("apart"))
    large = families.where(F.col("members") > SMALL_FAMILY).select("family", "set")
    heads = likely_among(contents, large.select(F.col("family").alias("set")), "set")
    heads = heads.select(F.col("set").alias("family"), F.col("items").alias("head"))
    differences = F.arrow_udf(_differences, "array<bigint>")
    large = (
        large.join(likely_among(contents, large, "set"), "set")
        .join(heads, "family")
        .select("family", "set", "size", differences("items", "head").alias("apart"))
        .dropDuplicates(["family", "set"])
    )
    links = _settled(small, min_percent).unionByName(_large_family_links(materialized(large), min_percent))
    groups = connected_components(links, "set", "other")

    labelled = firsts.join(groups.withColumnRenamed("node", "set"), "set").select("set", "doc", "component")
    smallest = labelled.groupBy("component").agg(F.min("doc").alias("smallest"))
    by_set = firsts.join(labelled.join(smallest, "component").select("set", "smallest"), "set", "left").select(
        "set", F.coalesce("smallest", "doc").alias("component_id")
    )
    return profiles.join(by_set, "set", "left").select(
        F.col("doc").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id"),
    )


def one_per_group(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays.

    Rows that share an id but not their text are documents of their own; of rows
    that repeat both, one stays. Rows with a null id are all kept, since no
    group can name them, and have no duplicates.
    """
    tag = fresh_prefix(documents)
    named = documents.where(F.col(id_col).isNotNull()).withColumn(tag, F.struct(id_col, F.xxhash64(text_col)))
    groups = similar_groups(named, tag, text_col, **options)
    rows = groups.groupBy(tag).agg(F.count(F.lit(1)).alias("rows"), F.min("component_id").alias("component"))
    stays = F.col(tag) == F.col("component")
    # Most documents stay and are alone with their id; only the others need a join, which moves their texts.
    others = materialized(rows.where(~stays | (F.col("rows") > 1)).select(tag, stays.alias(tag + "stays")))
    doubtful = maybe_among(others, tag)
    joined = named.where(doubtful).join(others, tag, "left").where(F.coalesce(tag + "stays", F.lit(True)))
    kept = named.where(~doubtful).unionByName(joined.drop(tag + "stays").dropDuplicates([tag])).drop(tag)
    return kept.unionByName(documents.where(F.col(id_col).isNull()))
