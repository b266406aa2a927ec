"""Merkle-tree fingerprints of documents with built-in SQL functions only.

A text is cut into leaves: its paragraphs (lines), a long paragraph from its
beginning in stretches of ``LEAF_CHARS`` characters. Consecutive leaves form
sections of ``SECTION_LEAVES``, whose digests form the root. The fingerprint is
the root, then for each section its digest and those of its leaves:

    root|section:leaf,leaf,...|section:leaf,...

Equal texts have equal roots. Of two different texts, equal section digests
rule out whole sections, and the leaves of the others show where the texts
differ. Every character of the text is in exactly one leaf.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

LEAF_CHARS = 64
SECTION_LEAVES = 32


def _digest(parts: Column, length: int) -> Column:
    return F.substring(F.sha2(parts, 256), 1, length)


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text; null counts as empty. Root digests keep 128 bits, the others 64."""
    leaves = F.transform(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"([^\\n]{{1,{LEAF_CHARS}}}\\n?|\\n)"), F.lit(1)),
        lambda leaf: F.lpad(F.lower(F.hex(F.xxhash64(leaf))), 16, "0"),
    )

    def sections(leaves: Column) -> Column:
        count = F.ceil(F.size(leaves) / SECTION_LEAVES).cast("int")
        return F.transform(
            F.filter(F.sequence(F.lit(0), count), lambda i: i < count),
            lambda i: F.array_join(F.slice(leaves, i * SECTION_LEAVES + 1, F.lit(SECTION_LEAVES)), ","),
        )

    branches = F.transform(_given(leaves, sections), lambda s: F.concat(_digest(s, 16), F.lit(":"), s))

    def rooted(branches: Column) -> Column:
        tops = F.transform(branches, lambda b: F.substring(b, 1, 16))
        return F.array_join(F.concat(F.array(_digest(F.array_join(tops, ","), 32)), branches), "|")

    return _given(branches, rooted)


def fingerprint_leaves(mark: Column) -> Column:
    """The leaf digests of a fingerprint, in the order of the text."""
    return F.flatten(
        F.transform(F.slice(F.split(mark, "\\|"), 2, 1 << 30), lambda b: F.split(F.substring_index(b, ":", -1), ","))
    )


def likeness(one: Column, other: Column) -> Column:
    """Share of leaves that two fingerprints have in common, from 0 to 1; equal roots give 1."""

    def share(sides: Column) -> Column:
        most = F.greatest(F.size(sides["a"]), F.size(sides["b"]))
        return F.when(most > 0, F.size(F.array_intersect(sides["a"], sides["b"])) / most).otherwise(F.lit(0.0))

    distinct = [F.array_distinct(fingerprint_leaves(x)).alias(n) for x, n in ((one, "a"), (other, "b"))]
    return F.when(one == other, F.lit(1.0)).otherwise(_given(F.struct(*distinct), share))


def differing_leaves(one: Column, other: Column) -> Column:
    """Numbers, from 0, of the leaves of ``one`` that ``other`` does not have at the same place.

    Sections with equal digests are skipped as a whole.
    """

    def branches(mark: Column) -> Column:
        return F.slice(F.split(mark, "\\|"), 2, 1 << 30)

    def within(i: Column, pair: Column) -> Column:
        leaves = [F.split(F.substring_index(pair[side], ":", -1), ",") for side in ("a", "b")]
        places = F.filter(
            F.sequence(F.lit(0), F.size(leaves[0]) - 1), lambda j: ~F.get(leaves[0], j).eqNullSafe(F.get(leaves[1], j))
        )
        return F.transform(places, lambda j: i * SECTION_LEAVES + j)

    pairs = F.arrays_zip(branches(one).alias("a"), branches(other).alias("b"))
    found = F.transform(
        pairs,
        lambda pair, i: F.when(
            pair["a"].isNotNull() & ~pair["a"].eqNullSafe(pair["b"]), within(i, pair)
        ).otherwise(F.array().cast("array<int>")),
    )
    return F.flatten(found)
