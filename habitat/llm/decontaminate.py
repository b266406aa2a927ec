"""Find benchmark passages in documents with Wu-Manber multi-pattern search.

Texts are sequences of lower-case words. A pattern is a window of consecutive
words of a benchmark item (a shorter item is one pattern). For each pattern
length a shift table, indexed by the last two words under the search position,
says how many words can be skipped because no pattern has these words nearer
to its end. Where the shift is zero, the hash of the window selects a bucket of
patterns, and their words are compared with those of the document.

Many stretches of text are searched side by side, each at its own pace, so a
step is one vectorised table lookup. Documents never leave their partition.
Benchmark items are compiled and shipped in blocks of bounded size; a larger
benchmark takes more passes over the same rows, not more memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitat.llm.frames import fresh_prefix
from habitat.llm.words import Words, letters_and_digits, mixed, sequence_hashes, split_words, text_runs

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20

_TABLE_BITS = 18
_LANE_WORDS = 256


class PatternSet:
    """Shift table and buckets for the patterns of one length."""

    def __init__(self, length: int, patterns: dict[bytes, set], hashes: dict[bytes, np.ndarray]):
        self.length = length
        self.block = min(2, length)
        self.shifts = np.full(1 << _TABLE_BITS, length - self.block + 1, np.int64)
        buckets: dict[int, list] = defaultdict(list)
        for text, items in patterns.items():
            symbols = hashes[text]
            places = np.arange(length - self.block + 1)
            np.minimum.at(self.shifts, self.slots(symbols, places), length - self.block - places)
            buckets[int(sequence_hashes(symbols, np.zeros(1, np.int64), length)[0])].append((text, items))
        self.buckets = dict(buckets)
        self.known = np.array(sorted(buckets), np.uint64)

    def slots(self, symbols: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Table slot of the block of words that begins at each of ``firsts``."""
        value = symbols[firsts]
        if self.block == 2:
            value = mixed(value + (symbols[firsts + 1] << np.uint64(1)))
        return (value >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def candidates(self, words: Words) -> np.ndarray:
        """First words of the windows that the shift table cannot rule out."""
        counts = np.maximum(np.diff(words.offsets) - self.length + 1, 0)
        lanes = -(-counts // _LANE_WORDS)
        text = np.repeat(np.arange(len(counts)), lanes)
        lane = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = words.offsets[:-1][text] + lane * _LANE_WORDS
        end = np.minimum(at + _LANE_WORDS, words.offsets[:-1][text] + counts[text])
        found = []
        while len(at):
            shift = self.shifts[self.slots(words.hashes, at + self.length - self.block)]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < end
            at, end = at[going], end[going]
        firsts = np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
        if not len(firsts) or not len(self.known):
            return firsts[:0]
        values = sequence_hashes(words.hashes, firsts, self.length)
        place = np.minimum(np.searchsorted(self.known, values), len(self.known) - 1)
        return firsts[self.known[place] == values]

    def occurrences(self, words: Words, data: np.ndarray) -> Iterator[tuple[int, set]]:
        """(first word, items) of every window whose words equal a pattern's."""
        firsts = self.candidates(words)
        values = sequence_hashes(words.hashes, firsts, self.length)
        for first, value in zip(firsts.tolist(), values.tolist()):
            spans = range(first, first + self.length)
            text = b" ".join(data[words.starts[i] : words.ends[i]].tobytes() for i in spans).lower()
            for pattern, items in self.buckets[value]:
                if pattern == text:
                    yield first, items


def compile_patterns(items: list[tuple[object, str | None]], window: int) -> list[PatternSet]:
    """Pattern sets, by length, of benchmark items (id, text); null and wordless texts have none."""
    patterns: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
    hashes: dict[bytes, np.ndarray] = {}
    texts = pa.array([text for _, text in items], pa.string())
    for row, offsets, data in text_runs(texts):
        words = split_words(offsets, data, letters_and_digits())
        for text in range(len(offsets) - 1):
            first, last = words.offsets[text], words.offsets[text + 1]
            length = min(window, last - first)
            for i in range(first, last - length + 1) if length else ():
                key = b" ".join(data[words.starts[j] : words.ends[j]].tobytes() for j in range(i, i + length)).lower()
                patterns[int(length)][key].add(str(items[row + text][0]))
                hashes[key] = words.hashes[i : i + length]
    return [PatternSet(length, found, hashes) for length, found in sorted(patterns.items())]


def _search(sets: list[PatternSet], column: pa.Array) -> tuple[list[int], list[list[int]], list[list[str]]]:
    """Per text: number of words, flat word spans that patterns cover, and the ids of the items found."""
    counts, spans, ids = [], [], []
    for _, offsets, data in text_runs(column):
        words = split_words(offsets, data, letters_and_digits())
        found: dict[int, list] = defaultdict(list)
        for patterns in sets:
            for first, items in patterns.occurrences(words, data):
                text = int(np.searchsorted(words.offsets, first, "right")) - 1
                found[text].append((first - int(words.offsets[text]), patterns.length, items))
        counts += np.diff(words.offsets).tolist()
        for text in range(len(offsets) - 1):
            hits = found.get(text, ())
            spans.append([x for first, length, _ in hits for x in (first, first + length)])
            ids.append(sorted(set().union(*(items for _, _, items in hits))) if hits else [])
    return counts, spans, ids


def _covered(spans: list[int]) -> int:
    total, reached = 0, 0
    for first, last in sorted(zip(spans[::2], spans[1::2])):
        total += max(0, last - max(first, reached))
        reached = max(reached, last)
    return total


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """The benchmark's rows in groups of about ``BLOCK_BYTES`` of text."""
    items = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(total // BLOCK_BYTES) + 1
    for part in range(parts):
        rows = items if parts == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part)
        yield [tuple(r) for r in rows.collect()]


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    prefix: str = "",
) -> DataFrame:
    """``documents`` with what the benchmark's windows hit in each text.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence), ``item_ids``
    (sorted as strings) and ``contaminated``, each name behind ``prefix``;
    columns of these names are replaced. Null, empty and wordless texts have no
    words and no hits; repeated rows get equal results; an empty benchmark hits
    nothing. Items with a null id count under the id ``None``.
    """
    spark = documents.sparkSession
    names = [prefix + n for n in ("n_words", "n_hit", "item_ids", "contaminated")]
    kept = [c for c in documents.columns if c.lower() not in names]
    tag = fresh_prefix(documents)
    found_words, found_spans, found_items = (tag + n for n in ("words", "spans", "items"))
    state = {found_words: "bigint", found_spans: "array<bigint>", found_items: "array<string>"}
    out = documents.select(*kept).withColumns({n: F.lit(None).cast(t) for n, t in state.items()})
    schema = out.schema
    for rows in _blocks(benchmark, item_id, item_text):
        shipped = spark.sparkContext.broadcast(rows)

        def scan(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            sets = compile_patterns(shipped.value, window)
            for batch in batches:
                counts, spans, ids = _search(sets, batch.column(text_col))
                earlier = zip(batch.column(found_spans).to_pylist(), batch.column(found_items).to_pylist())
                merged = [((a or []) + b, sorted({*(c or []), *d})) for (a, c), b, d in zip(earlier, spans, ids)]
                columns = [batch.column(c) for c in kept]
                columns += [
                    pa.array(counts, pa.int64()),
                    pa.array([m[0] for m in merged], pa.list_(pa.int64())),
                    pa.array([m[1] for m in merged], pa.list_(pa.string())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *state])

        out = out.mapInArrow(scan, schema)

    @F.arrow_udf("bigint")
    def covered(spans: pa.Array) -> pa.Array:
        return pa.array([_covered(s or []) for s in spans.to_pylist()], pa.int64())

    hit = F.when(F.size(found_spans) > 0, covered(found_spans)).otherwise(F.lit(0).cast("bigint"))
    return out.select(
        *kept,
        F.coalesce(found_words, F.lit(0).cast("bigint")).alias(names[0]),
        hit.alias(names[1]),
        F.coalesce(found_items, F.array().cast("array<string>")).alias(names[2]),
        (F.size(found_spans) > 0).alias(names[3]),
    )


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words hit, items found and a digest of their ids."""
    found = benchmark_hits(documents.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no window of the benchmark occurs, with their own columns."""
    tag = fresh_prefix(documents)
    found = benchmark_hits(documents, benchmark, prefix=tag)
    return found.where(~F.col(tag + "contaminated")).select(*documents.columns)
