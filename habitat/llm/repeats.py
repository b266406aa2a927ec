"""Remove passages that earlier documents have, found by merging Burrows-Wheeler transforms.

A byte goes if a string of ``LENGTH`` bytes around it also starts in a document
with a smaller id. Strings are judged on the input, and none crosses documents.

*Candidates.* Every string has an anchor, the short substring in it with the
smallest hash, so equal strings have equal anchors at equal places. Neighbouring
strings with the same anchor form a stretch of text. Stretches whose anchor only
one document has cannot repeat and stay where they are.

*Merging.* The other stretches are gathered by anchor, equal ones once. What
has the same anchor but differs is one collection whose transforms are merged:
the suffixes behind all its strings are interleaved, and each refinement pulls
the interleave through the transform (the bytes before each suffix), after which
it is right for two more bytes. No suffixes are compared. A suffix that no other
one agrees with leaves the interleave, so texts that share little more than an
anchor cost little. Where neighbours still agree after ``LENGTH`` bytes lies a
repeated interval, and the smallest id in it decides for all its strings.

*Frequent anchors.* An anchor with very many different stretches around it, as
in a common line amid differing text, would fill one task. Its stretches are
taken apart: each of their strings is gathered by a hash of its own bytes.

Documents are handled in shards of ``SHARD_BYTES``, which exchange packed
arrays rather than a row per string; their texts are shuffled once. A passage
that very many documents share leaves each shard once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitat.llm.frames import fresh_prefix, shard_count
from habitat.llm.words import mixed, powers, sequence_hashes, text_runs

LENGTH = 50
ANCHOR = 16
SHARD_BYTES = 4 << 20
# Stretches differ in the last byte of their content hash; an anchor with so many of the 256 values is frequent.
# It has about 700 different stretches.
FREQUENT = 240

_PLACES = np.uint64((1 << 28) - 1)
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
_NEVER = np.iinfo(np.int64).max


@dataclass
class Stretches:
    """Runs of neighbouring strings with one anchor: first string, number of strings, text, anchor and content hash."""

    first: np.ndarray
    count: np.ndarray
    text: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def stretches(column: pa.ChunkedArray | pa.Array) -> Stretches:
    """All stretches of the texts; places count from the first byte of the column."""
    found, base = [], 0
    for row, offsets, data in text_runs(column):
        if len(data) >= LENGTH:
            first, count, anchor, content = _stretches(offsets, data)
            text = row + np.searchsorted(offsets, first, "right") - 1
            found.append((first + base, count, text, anchor, content))
        base += len(data)
    if not found:
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    return Stretches(*(np.concatenate(part) for part in zip(*found)))


def _stretches(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[: len(data)], out=sums[1:])
    count = len(data) - ANCHOR + 1
    hashes = sums[ANCHOR:] - sums[:count]
    hashes *= down[:count]
    # The hash first, then the place: the leftmost of the smallest.
    least = hashes & ~_PLACES
    least |= np.arange(count, dtype=np.uint64)
    width, wanted = 1, LENGTH - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = np.ones(len(least), bool)
    ends = (offsets[1:, None] - np.arange(1, LENGTH)).ravel()
    inside[ends[(ends >= 0) & (ends < len(least))]] = False
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    # A stretch ends where the next one begins or its text has no more strings.
    ends = inside.copy()
    ends[:-1] &= new[1:] | ~inside[1:]
    number = np.flatnonzero(ends) + 1 - first
    place = (least[first] & _PLACES).astype(np.int64)
    content = mixed((sums[first + number + LENGTH - 1] - sums[first]) * down[first] + number.astype(np.uint64))
    return first, number, mixed(hashes[place]), content


def _grouped(values: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values ordered by bucket, the bucket bounds, and where each value went."""
    distinct, inverse = np.unique(values, return_inverse=True)
    bucket = (distinct % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return distinct[order], np.searchsorted(bucket[order], np.arange(buckets + 1)), place[inverse]


def _short(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(32)).astype(np.uint32)


def _take(data: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The bytes of many slices, one after another."""
    ends = np.cumsum(length)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + length, length)]


def _table(**columns) -> pa.Table:
    kinds = {"shard": pa.int32(), "bucket": pa.int32()}
    return pa.table({k: pa.array(v, kinds.get(k, pa.binary())) for k, v in columns.items()})


def _anchor_lists(shard: pa.Table, number: int, buckets: int) -> pa.Table:
    """The distinct anchors of a shard, packed by bucket, each with the last bytes of its stretches' content hashes."""
    found = stretches(shard.column("text"))
    anchors, bounds, place = _grouped(found.anchor, buckets)
    full = np.flatnonzero(np.diff(bounds))
    pairs = np.unique(place << 8 | (found.content & np.uint64(255)).astype(np.int64))
    more = (np.bincount(pairs >> 8, minlength=len(anchors)) - 1).astype(np.uint8)
    ends, last = np.searchsorted(pairs, bounds << 8), (pairs & 255).astype(np.uint8)
    return _table(
        bucket=full,
        shard=np.full(len(full), number),
        anchors=[_short(anchors[bounds[b] : bounds[b + 1]]).tobytes() for b in full],
        more=[more[bounds[b] : bounds[b + 1]].tobytes() for b in full],
        last=[last[ends[b] : ends[b + 1]].tobytes() for b in full],
    )


def _shared_anchors(lists: pa.Table) -> pa.Table:
    """For each shard's list of a bucket, which of its anchors other lists have too, and which are frequent."""
    arrays = [np.frombuffer(a, np.uint32) for a in lists.column("anchors").to_pylist()]
    more, last = (np.frombuffer(b"".join(lists.column(c).to_pylist()), np.uint8) for c in ("more", "last"))
    _, inverse, counts = np.unique(np.concatenate(arrays), return_inverse=True, return_counts=True)
    # Only anchors with enough stretches in all lists together can be frequent.
    many = np.bincount(inverse, more + 1.0) >= FREQUENT
    owner = np.repeat(inverse, more.astype(np.int64) + 1)
    pairs = np.unique((owner << 8 | last)[many[owner]])
    frequent = np.bincount(pairs >> 8, minlength=len(counts)) >= FREQUENT
    ends = np.cumsum([len(a) for a in arrays])[:-1]
    return _table(
        shard=lists.column("shard").to_pylist(),
        bucket=lists.column("bucket").to_pylist(),
        bits=[np.packbits(s).tobytes() for s in np.split(counts[inverse] > 1, ends)],
        frequent=[np.packbits(s).tobytes() for s in np.split(frequent[inverse], ends)],
    )


def _taken_apart(found: Stretches, frequent: np.ndarray, data: np.ndarray) -> Stretches:
    """``found`` with each string of the ``frequent`` stretches by itself; the hash of its bytes is its anchor and content."""
    count = found.count[frequent]
    first = _take(np.arange(len(data)), found.first[frequent], count)
    own = sequence_hashes(_BYTES[data], first, LENGTH)
    strings = (first, np.ones(len(first), np.int64), np.repeat(found.text[frequent], count), own, own)
    rest = (getattr(found, f)[~frequent] for f in ("first", "count", "text", "anchor", "content"))
    return Stretches(*(np.concatenate(pair) for pair in zip(rest, strings)))


@dataclass
class Candidates:
    """Stretches of a shard that may repeat elsewhere, and the distinct ones among them by bucket."""

    found: Stretches
    documents: np.ndarray
    bounds: np.ndarray
    place: np.ndarray
    sample: np.ndarray


def _flagged(flags: pa.Table, name: str, sizes: np.ndarray) -> np.ndarray:
    """The flags ``name`` of a shard's anchors, of which each bucket has so many."""
    packed = dict(zip(flags.column("bucket").to_pylist(), flags.column(name).to_pylist()))
    bits = [np.unpackbits(np.frombuffer(packed.get(b, b""), np.uint8)) for b in range(len(sizes))]
    return np.concatenate([np.resize(f, n) if len(f) else np.zeros(n, np.uint8) for f, n in zip(bits, sizes)]) > 0


def _candidates(shard: pa.Table, data: np.ndarray, flags: pa.Table, buckets: int) -> Candidates:
    all_found = stretches(shard.column("text"))
    ids = shard.column("doc").combine_chunks().fill_null(_NEVER).to_numpy()
    anchors, bounds, place = _grouped(all_found.anchor, buckets)
    elsewhere, frequent = (_flagged(flags, name, np.diff(bounds)) for name in ("bits", "frequent"))
    texts = all_found.text
    least, most = np.full(len(anchors), len(ids)), np.full(len(anchors), -1)
    np.minimum.at(least, place, texts)
    np.maximum.at(most, place, texts)
    live = (elsewhere | (least < most))[place]
    found = Stretches(*(getattr(all_found, f)[live] for f in ("first", "count", "text", "anchor", "content")))
    apart = frequent[place][live]
    if apart.any():
        found = _taken_apart(found, apart, data)
    # A stretch goes to its anchor's bucket; within it, equal stretches are one.
    bucket = (found.anchor % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((found.content, bucket))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(bucket[order]) != 0) | (np.diff(found.content[order]) != 0)
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    return Candidates(found, ids[found.text], np.searchsorted(bucket[order][new], np.arange(buckets + 1)), place, order[new])


def _shard_bytes(shard: pa.Table) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint8), *(data for _, _, data in text_runs(shard.column("text")))])


def _stretch_lists(shard: pa.Table, flags: pa.Table, number: int, buckets: int) -> pa.Table:
    """The distinct stretches of a shard that may repeat, with the smallest id that has each, packed by bucket."""
    data = _shard_bytes(shard)
    got = _candidates(shard, data, flags, buckets)
    smallest = np.full(len(got.sample), _NEVER)
    np.minimum.at(smallest, got.place, got.documents)
    first, count, anchor, content = (getattr(got.found, f)[got.sample] for f in ("first", "count", "anchor", "content"))
    # Strings taken apart are known by their hashes: they count as 0 and send no text.
    whole = anchor != content
    length = (count + LENGTH - 1) * whole
    full = np.flatnonzero(np.diff(got.bounds))
    parts = [slice(got.bounds[b], got.bounds[b + 1]) for b in full]
    return _table(
        bucket=full,
        shard=np.full(len(full), number),
        anchors=[_short(anchor[p]).tobytes() for p in parts],
        contents=[content[p].tobytes() for p in parts],
        counts=[(count * whole)[p].astype(np.uint8).tobytes() for p in parts],
        ids=[smallest[p].tobytes() for p in parts],
        texts=[_take(data, first[p], length[p]).tobytes() for p in parts],
    )


def interleaved_minima(data: np.ndarray, first: np.ndarray, count: np.ndarray, ids: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """For every string of every stretch, the smallest id that has an equal string.

    ``data`` holds the stretches one after another: ``count`` strings each, from
    ``first`` on. Only stretches with equal numbers in ``anchor`` share strings.
    """
    out = np.repeat(ids, count)
    pairs = data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]
    # The interleave holds the suffixes behind the strings, first in the order of their anchors, and goes backwards.
    string = np.arange(len(out), dtype=np.int32)
    suffix = (string + np.repeat(first - np.cumsum(count) + count, count) + LENGTH).astype(np.int32)
    block = np.repeat(anchor, count).astype(np.int32)
    turn = np.argsort(block, kind="stable")
    string, suffix, block = string[turn], suffix[turn], block[turn]
    for _ in range(LENGTH // 2):
        suffix -= 2
        symbols = pairs[suffix]
        turn = np.argsort(symbols, kind="stable")
        symbols, block = symbols[turn], block[turn]
        new = np.ones(len(turn) + 1, bool)
        new[1:-1] = (symbols[1:] != symbols[:-1]) | (block[1:] != block[:-1])
        # What is alone in its block stays alone, however many bytes are put before it.
        several = np.flatnonzero(~(new[:-1] & new[1:]))
        turn, block = turn[several], np.cumsum(new[:-1], dtype=np.int32)[several]
        string, suffix = string[turn], suffix[turn]
        if not len(string):
            return out
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    out[string] = np.repeat(np.minimum.reduceat(out[string], starts), np.diff(starts, append=len(string)))
    return out


def _merged(lists: pa.Table) -> pa.Table:
    """For every stretch of every shard's list, the smallest ids of its strings, as runs of equal ids."""

    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(lists.column(name).to_pylist()), kind)

    anchors, contents, ids = column("anchors", np.uint32), column("contents", np.uint64), column("ids", np.int64)
    count, data = column("counts", np.uint8).astype(np.int64), column("texts", np.uint8)
    whole = count > 0
    sizes = (count + LENGTH - 1) * whole
    first, count = np.cumsum(sizes) - sizes, np.maximum(count, 1)
    _, sample, place = np.unique(contents, return_index=True, return_inverse=True)
    smallest = np.full(len(sample), _NEVER)
    np.minimum.at(smallest, place, ids)
    # Stretches alone with their anchor, and strings taken apart, have nothing to merge with.
    _, kind, holders = np.unique(anchors[sample], return_inverse=True, return_counts=True)
    several = np.flatnonzero((holders[kind] > 1) & whole[sample])
    own = count[sample]
    starts = np.cumsum(own) - own
    answers = np.repeat(smallest, own)
    if len(several):
        chosen, length = sample[several], sizes[sample[several]]
        texts = _take(data, first[chosen], length)
        minima = interleaved_minima(texts, np.cumsum(length) - length, own[several], smallest[several], kind[several])
        answers[_take(np.arange(len(answers)), starts[several], own[several])] = minima
    packed, at = [], 0
    for size in [len(c) for c in lists.column("counts").to_pylist()]:
        part = place[at : at + size]
        values = answers[_take(np.arange(len(answers)), starts[part], own[part])]
        new = np.flatnonzero(np.diff(values, prepend=values[0] - 1))
        lengths = np.diff(new, append=len(values)).astype(np.int32)
        packed.append(np.int64(len(new)).tobytes() + values[new].tobytes() + lengths.tobytes())
        at += size
    return _table(shard=lists.column("shard").to_pylist(), bucket=lists.column("bucket").to_pylist(), runs=packed)


def _unpacked(runs: bytes) -> np.ndarray:
    n = int(np.frombuffer(runs, np.int64, 1)[0])
    return np.repeat(np.frombuffer(runs, np.int64, n, 8), np.frombuffer(runs, np.int32, n, 8 + 8 * n))


def _whole_characters(gone: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Keep every character of which some byte is kept."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    return np.repeat(np.logical_and.reduceat(gone, starts), np.diff(starts, append=len(data))) if len(starts) else gone


def _without_repeats(shard: pa.Table, flags: pa.Table, answers: dict[int, bytes], buckets: int, whole: bool) -> pa.Table:
    """The shard's rows with what is left of their texts (``kept``) and the byte ``spans`` taken out."""
    data = _shard_bytes(shard)
    got = _candidates(shard, data, flags, buckets)
    lengths = pa.compute.binary_length(shard.column("text")).combine_chunks().fill_null(0).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    edges = np.zeros(len(data) + 1, np.int32)
    if len(got.sample):
        least = np.concatenate([_unpacked(answers[b]) for b in sorted(answers)])
        own = got.found.count[got.sample]
        count = got.found.count
        from_answer = _take(np.arange(len(least)), (np.cumsum(own) - own)[got.place], count)
        strings = _take(np.arange(len(data)), got.found.first, count)
        strings = strings[least[from_answer] < np.repeat(got.documents, count)]
        edges += np.bincount(strings, minlength=len(edges)).astype(np.int32)
        edges -= np.bincount(strings + LENGTH, minlength=len(edges)).astype(np.int32)
    gone = np.cumsum(edges[:-1]) > 0
    if whole:
        gone = _whole_characters(gone, data)
    full = offsets[:-1][np.diff(offsets) > 0]
    begins, ends = gone.copy(), gone.copy()
    begins[1:] &= ~gone[:-1]
    begins[full] = gone[full]
    ends[:-1] &= ~gone[1:]
    ends[full[1:] - 1] = gone[full[1:] - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    owner = np.searchsorted(offsets, begin, "right") - 1
    spans = np.column_stack([begin, end]) - offsets[owner, None]
    numbers = np.searchsorted(owner, np.arange(len(lengths) + 1)).astype(np.int32)
    left = np.concatenate([[0], np.cumsum(~gone)])[offsets]
    kept = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone])]
    )
    pairs = pa.StructArray.from_arrays([pa.array(spans[:, 0]), pa.array(spans[:, 1])], ["start", "end"])
    return shard.append_column("kept", kept.cast(pa.binary())).append_column(
        "spans", pa.ListArray.from_arrays(pa.array(numbers), pairs)
    )


def remove_repeats(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_characters: bool = False,
    shard_bytes: int = SHARD_BYTES,
    prefix: str = "",
) -> DataFrame:
    """``documents`` with ``kept``, the bytes left of each text, and ``spans``, the (start, end) of those taken out.

    With ``whole_characters`` a character stays if any of its bytes does.
    Both names stand behind ``prefix`` and replace columns so named. Null texts are
    empty. Rows that repeat an id do not count as earlier documents for each
    other; a null id comes after all others. Ids are integers.
    """
    names = [c for c in documents.columns if c not in (f"{prefix}kept", f"{prefix}spans")]
    tag = fresh_prefix(documents)
    total = documents.agg(F.sum(F.octet_length(text_col))).first()[0]
    shards = shard_count(documents.sparkSession, total, shard_bytes)
    # As many buckets as shards keep both of one size, however large the input.
    buckets = shards
    shard = F.pmod(F.xxhash64(id_col), F.lit(shards)).cast("int")
    rows = documents.select(*names, shard.alias(f"{tag}shard"))
    schema = rows.select(*names, F.lit(b"").alias(f"{prefix}kept")).schema.simpleString()[7:-1]
    columns = {id_col: "doc", text_col: "text"}

    def texts(table: pa.Table) -> pa.Table:
        # Equal rows in any order give the same arrays: what depends on order stays within one function.
        return pa.table({new: table.column(old) for old, new in columns.items()})

    def anchor_lists(table: pa.Table) -> pa.Table:
        return _anchor_lists(texts(table), table.column(f"{tag}shard")[0].as_py(), buckets)

    def stretch_lists(table: pa.Table, flags: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _stretch_lists(texts(table), flags, 0, buckets)
        return _stretch_lists(texts(table), flags, table.column(f"{tag}shard")[0].as_py(), buckets)

    def without_repeats(table: pa.Table, back: pa.Table) -> pa.Table:
        is_flag = back.column("bits").is_valid()
        flags, runs = back.filter(is_flag), back.filter(pa.compute.invert(is_flag))
        answers = dict(zip(runs.column("bucket").to_pylist(), runs.column("runs").to_pylist()))
        found = _without_repeats(texts(table), flags, answers, buckets, whole_characters)
        out = table.select(names)
        return out.append_column(f"{prefix}kept", found.column("kept")).append_column(f"{prefix}spans", found.column("spans"))

    by_shard = rows.groupBy(f"{tag}shard")
    lists = by_shard.applyInArrow(anchor_lists, "bucket int, shard int, anchors binary, more binary, last binary")
    flags = lists.groupBy("bucket").applyInArrow(_shared_anchors, "shard int, bucket int, bits binary, frequent binary")
    packed = by_shard.cogroup(flags.groupBy("shard")).applyInArrow(
        stretch_lists,
        "bucket int, shard int, anchors binary, contents binary, counts binary, ids binary, texts binary",
    )
    runs = packed.groupBy("bucket").applyInArrow(_merged, "shard int, bucket int, runs binary")
    back = flags.unionByName(runs, allowMissingColumns=True)
    return by_shard.cogroup(back.groupBy("shard")).applyInArrow(
        without_repeats, f"{schema}, {prefix}spans array<struct<start: bigint, end: bigint>>"
    )


def removal_report(documents: DataFrame) -> DataFrame:
    """One row per document: its bytes, those taken out and in how many spans, and a digest of the rest."""
    found = remove_repeats(documents.select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
