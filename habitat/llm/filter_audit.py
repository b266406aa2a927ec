"""What each document filter removes, alone and after the others, in every order.

A document survives a set of filters when it fails none of them. With five
filters there are 32 sets, so a document becomes a 32-bit word: bit ``s`` says
whether it survives set ``s``. Counting each bit over all words gives the
survivors of every set, and those numbers alone settle what any filter removes
at any place in any order; no order is ever run.

Bits are counted by carry-save addition: three words become one of sums and one
of carries, which count double, until hardly any words are left.

The filters are

* A: too few words,
* B: too few different words among all,
* C: too many capital letters,
* D: a character that code, tables and prices have,
* E: the same text as a document with a smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitat.llm.frames import materialized

FILTERS = "ABCDE"
SETS = 1 << len(FILTERS)
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
MARKS = b"#$%&*|"

_CAPITALS = bytes(range(65, 91))
_EARLIER_COPY = 1 << FILTERS.index("E")
_BITS = np.arange(SETS, dtype=np.uint32)
# Survivors are counted for all documents, for those of good quality and for toxic ones.
_KINDS = ("documents", "good", "toxic")
_MAX_PARTS = 1000

AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


def failed_filters(text: bytes, characters: int) -> int:
    """Filters A to D that a text fails, one bit each."""
    words = text.split()
    failures = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * (len(text) - len(text.translate(None, _CAPITALS))) > MAX_CAPITAL_PERCENT * characters,
        len(text.translate(None, MARKS)) < len(text),
    )
    return sum(1 << i for i, failed in enumerate(failures) if failed)


def _examined(texts: pa.Array) -> pa.Array:
    """Failed filters and digest of every text."""
    texts = texts.fill_null("")
    lengths = pc.utf8_length(texts).to_pylist()
    found, digests = [], []
    for text, characters in zip(texts.cast(pa.binary()), lengths):
        text = text.as_py()
        found.append(failed_filters(text, characters))
        digests.append(sha256(text).digest())
    return pa.StructArray.from_arrays([pa.array(found, pa.int32()), pa.array(digests, pa.binary())], ["failed", "digest"])


def survival_words() -> np.ndarray:
    """For every combination of failed filters the word of the sets that a document survives."""
    return np.array([sum(1 << s for s in range(SETS) if not s & failed) for failed in range(SETS)], np.uint32)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of ``words`` have each bit set."""
    counts = np.zeros(SETS, np.int64)
    weight = 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            half = a ^ b
            carries.append(a & b | half & c)
            words = np.concatenate([half ^ c, words[3 * third :]])
        for word in words:
            counts += weight * (word >> _BITS & 1)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _count_survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = survival_words()
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        words = table[batch.column("failed").to_numpy()]
        parts = batch.column("part").dictionary_encode()
        codes = parts.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        ends = np.searchsorted(codes[order], np.arange(len(parts.dictionary) + 1))
        marked = [batch.column(kind).to_numpy(zero_copy_only=False) for kind in _KINDS[1:]]
        for code, part in enumerate(parts.dictionary.to_pylist()):
            rows = order[ends[code] : ends[code + 1]]
            counts = [bit_counts(words[rows]), *(bit_counts(words[rows[kind[rows]]]) for kind in marked)]
            totals[part] = totals.get(part, 0) + np.array(counts)
        if len(totals) > _MAX_PARTS:
            yield _survivor_rows(totals)
            totals = {}
    if totals:
        yield _survivor_rows(totals)


def _survivor_rows(totals: dict[str, np.ndarray]) -> pa.RecordBatch:
    parts = [part for part in totals for _ in range(SETS)]
    counts = np.concatenate(list(totals.values()), axis=1)
    sets = pa.array(np.tile(np.arange(SETS, dtype=np.int32), len(totals)))
    return pa.RecordBatch.from_arrays([pa.array(parts), sets, *map(pa.array, counts)], ["part", "filters", *_KINDS])


def surviving_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Survivors of every set of filters: ``part``, ``filters`` (one bit each), ``documents``, ``good``, ``toxic``.

    A part is a value of ``lang``; null counts as the empty string. A null text
    is empty. A document without an id is no copy and has no copies. Labels
    given more than once count if any of them is 1. Texts are told apart by
    their SHA-256.
    """
    examine = F.arrow_udf(_examined, "failed int, digest binary")
    examined = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), examine("text").alias("found"))
    facts = materialized(examined.select("doc_id", "part", "found.failed", "found.digest"))
    # Joining on the id as well spreads the copies of one text over all tasks.
    firsts = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).dropna().withColumn("first", F.lit(True))
    known = labels.groupBy("doc_id").agg(*(F.max(F.col(c) == 1).alias(c) for c in ("quality", "toxic")))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    words = facts.join(firsts, ["doc_id", "digest"], "left").join(known, "doc_id", "left").select(
        "part",
        (F.col("failed") + F.when(copy, _EARLIER_COPY).otherwise(0)).alias("failed"),
        F.coalesce("quality", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )
    counted = words.mapInArrow(_count_survivors, "part string, filters int, documents bigint, good bigint, toxic bigint")
    return counted.groupBy("part", "filters").agg(*(F.sum(kind).alias(kind) for kind in _KINDS))


def _orders_of_part(survivors: pa.Table) -> pa.Table:
    """All orders of one part, from its 32 rows of survivors."""
    survivors = survivors.sort_by("filters")
    kept, good, toxic = (survivors.column(kind).to_pylist() for kind in _KINDS)
    part, everything = survivors.column("part")[0].as_py(), SETS - 1
    rows, in_all = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            after = before | own
            removed = kept[before] - kept[after]
            failing = kept[0] - kept[own]
            only = kept[everything ^ own] - kept[everything]
            lost = (good[before] - good[after], toxic[before] - toxic[after])
            rows.append([part, "".join(order), step, kept[after], removed, failing - removed, only, *lost])
            in_all[name] += removed
            before = after
    for row in rows:
        row.append(in_all[row[1][row[2] - 1]])
    fields = [field.split() for field in AUDIT_SCHEMA.split(", ")]
    kinds = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}
    return pa.table({name: pa.array(values, kinds[kind]) for (name, kind), values in zip(fields, zip(*rows))})


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, for each part.

    ``kept`` and ``removed`` count documents at that step, ``redundant`` those
    that fail the filter but were gone before, ``unique_fails`` those that fail
    no other, ``good_lost`` and ``toxic_lost`` removed documents with that label,
    and ``shapley`` what the filter removes, summed over all orders. An empty
    table gives no rows.
    """
    return surviving_documents(documents, labels).groupBy("part").applyInArrow(_orders_of_part, AUDIT_SCHEMA)
