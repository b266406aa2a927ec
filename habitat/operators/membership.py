"""Tests for membership in large sets of keys that need no join.

A bitmap of a bounded size holds the hashes of all keys. It never misses a key and
seldom takes another value for one, so it tells which rows a join or an
aggregation can do without.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FILTER_BITS = 1 << 26
_LARGEST_FILTER_BITS = 1 << 29
_BITMAP_BITS = 1 << 15
_SPARSE = 128


def hash_bitmap(keys: DataFrame, hashed: Column, count: int = 0) -> np.ndarray:
    """A bitmap in which ``may_contain`` finds the 64-bit hashes of all ``keys``.

    It has at most 8 MB, and up to 64 MB where ``count`` says that there are very many keys.
    """
    size = min(max(_FILTER_BITS, 1 << (8 * count).bit_length()), _LARGEST_FILTER_BITS)
    slot = F.pmod(hashed, F.lit(size))
    maps = keys.select((slot / _BITMAP_BITS).cast("int").alias("part"), (slot % _BITMAP_BITS).alias("bit"))
    parts = maps.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    bits = np.zeros(size // 8, np.uint8).reshape(-1, _BITMAP_BITS // 8)
    for part in parts:
        bits[part["part"]] = np.frombuffer(part["bits"], np.uint8)
    return _halved_while_sparse(bits.ravel())


def _halved_while_sparse(bitmap: np.ndarray) -> np.ndarray:
    """A smaller bitmap of the same keys in which still less than one bit of ``_SPARSE`` is set.

    Every task's machine keeps a copy of a bitmap, which for few keys would be larger than the rows it spares.
    """
    held = int(np.bitwise_count(bitmap).sum(dtype=np.int64))
    while len(bitmap) > _BITMAP_BITS // 8 and held * _SPARSE < 4 * len(bitmap):
        bitmap = bitmap[: len(bitmap) // 2] | bitmap[len(bitmap) // 2 :]
    return bitmap


def may_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be one of the bitmap's keys; true for all that are."""
    places = hashes % (8 * len(bitmap))
    return bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1 == 1


def _maybe_in(keys: DataFrame, hashed: Column, value: Column) -> Column:
    """Whether the hash ``value`` may be one of the hashes ``hashed`` of ``keys``."""
    shipped = keys.sparkSession.sparkContext.broadcast(hash_bitmap(keys, hashed))

    @F.arrow_udf("boolean")
    def found(hashes: pa.Array) -> pa.Array:
        return pa.array(may_contain(shipped.value, hashes.to_numpy()))

    return found(value)


def maybe_among(keys: DataFrame, name: str) -> Column:
    """Whether the value of column ``name`` may occur in ``keys``; true for all that do."""
    return _maybe_in(keys, F.xxhash64(name), F.xxhash64(name))


def maybe_repeated(rows: DataFrame) -> Column:
    """Whether a row may occur more than once in ``rows`` with all columns equal; true for all that do.

    Only hashes are shuffled to find out, so rows that occur once, mostly nearly
    all, need not be moved whole to look for their copies.
    """
    content = F.xxhash64(*rows.columns)
    copies = rows.groupBy(content.alias("content")).agg(F.count(F.lit(1)).alias("copies"))
    return _maybe_in(copies.where("copies > 1"), F.col("content"), content)


def likely_among(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` whose ``name`` may occur in ``keys``; every row whose does is kept.

    This spares a later join from shuffling most rows without a partner.
    """
    return rows.where(maybe_among(keys, name))
