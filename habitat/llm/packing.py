"""Pack tokenised documents into as few training sequences as possible.

Only longer documents are cut, into full sequences and one shorter first piece.
Pieces are packed by their length alone, so the plan needs nothing but the
number of pieces of each length, a table of at most ``capacity`` rows however
large the corpus is. Large items, above a third of the capacity, go into bins
first: each is matched with the longest other large item that still fits,
which is the most that a bin can hold. Smaller items then fill the gaps, the
longest first, each into the tightest gap that takes it.

The plan handles equal items and equal bins in runs. A piece finds its place
from its rank among the pieces of its length, so pieces are neither collected
nor sorted globally, and one very frequent length is as good as many.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitat.llm.frames import materialized

CAPACITY = 2048
END_ID = 0

# How the public byte-level vocabulary splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_characters() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_bpe(vocabulary: str) -> tiktoken.Encoding:
    """Encoder for the contents of a ``tokenizer.json`` of a byte-level vocabulary whose ids follow its merges."""
    described = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    letters = _byte_characters()
    words = {word: i for word, i in described["model"]["vocab"].items() if word not in special}
    ranks = {bytes(letters[c] for c in word): i for word, i in words.items()}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[list[tuple[int, ...]], int]:
    """Plan for ``counts[length]`` items of each length: runs of equal placements, and the number of bins.

    A run (length, first rank, bin, items per bin, offset) places the items of
    a length from that rank on: so many per bin from ``bin`` on, the first at
    ``offset``. Each run ends where the next of its length begins.
    """
    left = {length: n for length, n in counts.items() if n}
    rank = dict.fromkeys(left, 0)
    runs: list[tuple[int, ...]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    bins = 0

    def place(length: int, first: int, n: int, each: int, offset: int) -> None:
        runs.append((length, rank[length], first, each, offset))
        rank[length] += n
        left[length] -= n

    def open_gap(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, n))

    large = sorted(length for length in left if 3 * length > capacity)
    for length in reversed(large):
        while left[length]:
            partner = next((p for p in reversed(large) if p + length <= capacity and left[p] > (p == length)), None)
            if partner is None:
                n = left[length]
                place(length, bins, n, 1, 0)
                open_gap(capacity - length, bins, n)
            elif partner == length:
                n = left[length] // 2
                place(length, bins, 2 * n, 2, 0)
                open_gap(capacity - 2 * length, bins, n)
            else:
                n = min(left[length], left[partner])
                place(length, bins, n, 1, 0)
                place(partner, bins, n, 1, length)
                open_gap(capacity - length - partner, bins, n)
            bins += n

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            spot = bisect_left(sizes, length)
            if spot == len(sizes):
                n = -(-left[length] // (capacity // length))
                open_gap(capacity, bins, n)
                bins += n
                continue
            gap = sizes[spot]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
                sizes.pop(spot)
            each = min(gap // length, left[length])
            used = min(n, left[length] // each)
            place(length, first, used * each, each, capacity - gap)
            open_gap(gap - each * length, first, used)
            open_gap(gap, first + used, n - used)
    return runs, bins


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces (``doc``, ``piece``, ``start``, ``length``, ``ids_crc32``) of the documents (``doc``, ``text``).

    ``tokenizer`` is the text of the vocabulary file. Null and empty texts have
    the end id alone. The first piece of a long document takes what does not
    fill a whole sequence.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(shipped.value)
        for batch in batches:
            rows, places = [], []
            for i, text in enumerate(batch.column("text")):
                ids = np.array([*encoder.encode(text.as_py() or "", allowed_special="all"), end_id], "<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                if len(ids) < capacity:
                    cuts = [0, len(ids)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
                    places.append(i)
            piece, start, length, crc = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(pa.array(places, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()),
                ],
                ["doc", "piece", "start", "length", "ids_crc32"],
            )

    kind = documents.schema["doc"].dataType.simpleString()
    return documents.mapInArrow(cut, f"doc {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Place of every piece of every document: ``sequence_id`` and ``offset`` in that sequence.

    Every row is packed, repeated rows too; a null or empty text is a piece of
    one token. An empty table gives no rows.
    """
    texts = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    pieces = token_pieces(texts, tokenizer, capacity, end_id)
    # A piece's rank among those of its length: those of earlier tasks, then its place in its own.
    pieces = materialized(pieces.withColumn("part", F.spark_partition_id()))
    counts = pieces.groupBy("part", "length").agg(F.count("length").alias("n"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs, _ = pack_lengths(totals, capacity)
    runs.sort()
    table = np.array(runs, np.int64).reshape(-1, 5)
    shipped = documents.sparkSession.sparkContext.broadcast(table)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part", "length").orderBy("doc", "piece", "start", "ids_crc32")
    ranked = pieces.withColumn("within", F.row_number().over(within) - 1).join(before, ["part", "length"])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = shipped.value
        keys = runs[:, 0] << 48 | runs[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("before").to_numpy() + batch.column("within").to_numpy()
            run = runs[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            turn = rank - run[:, 1]
            kept = [batch.column(c) for c in ("doc", "piece", "start", "length", "ids_crc32")]
            sequence = pa.array(run[:, 2] + turn // run[:, 3])
            offset = pa.array(run[:, 4] + turn % run[:, 3] * length)
            yield pa.RecordBatch.from_arrays([*kept, sequence, offset], names)

    names = [id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    kind = texts.schema["doc"].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    return ranked.select("doc", "piece", "start", "length", "ids_crc32", "before", "within").mapInArrow(locate, schema)
