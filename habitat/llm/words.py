"""Vectorised words and rolling hashes over the UTF-8 bytes of many texts at once.

Texts arrive as Arrow string columns. They are handled in runs of whole texts
of about ``RUN_BYTES`` bytes, so the working memory does not depend on the
batch size; a longer text forms a run of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range; distinct inputs stay distinct."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_A
    values = (values ^ (values >> np.uint64(27))) * _MIX_B
    return values ^ (values >> np.uint64(31))


def _folded_symbols() -> np.ndarray:
    """One random 64-bit number per byte; A-Z share those of a-z."""
    symbols = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    symbols[65:91] = symbols[97:123]
    return symbols


_SYMBOLS = _folded_symbols()


def not_white() -> np.ndarray:
    """Bytes of words that only ASCII white space separates."""
    table = np.ones(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def letters_and_digits() -> np.ndarray:
    """Bytes of ASCII letters and digits and of every other character outside ASCII."""
    table = np.zeros(256, bool)
    for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        table[first : last + 1] = True
    return table


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""

    def run(base: int) -> np.ndarray:
        out = np.full(length, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return run(_BASE), run(_INVERSE)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(RUN_BYTES + 1, 1 << (length - 1).bit_length()) if length > 1 else RUN_BYTES + 1)


def text_runs(column: pa.Array | pa.ChunkedArray, limit: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, offsets of the texts, their bytes) for each run; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    if column.null_count:
        empty = b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else ""
        column = column.fill_null(empty)
    if not len(column):
        return
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        span = offsets[first : last + 1].astype(np.int64)
        yield first, span - span[0], data[span[0] : span[-1]]
        first = last


@dataclass
class Words:
    """Words of a run of texts: their byte spans, hashes and the word offsets of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, text) of every ``length`` consecutive words of one text."""
        counts = np.maximum(np.diff(self.offsets) - length + 1, 0)
        text = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        return self.offsets[:-1][text] + place, text


def split_words(offsets: np.ndarray, data: np.ndarray, in_word: np.ndarray) -> Words:
    """Words of the texts in ``data``; hashes take A-Z as a-z. No word crosses a text."""
    inside = in_word[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SYMBOLS[data] * up[: len(data)], out=sums[1:])
    hashes = mixed((sums[stops] - sums[starts]) * down[starts])
    return Words(starts, stops, hashes, np.searchsorted(starts, offsets))


def sequence_hashes(symbols: np.ndarray, firsts: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` symbols that begin at each of ``firsts``."""
    out = np.full(len(firsts), length, np.uint64)
    for i in range(length):
        out = out * np.uint64(_BASE) + symbols[firsts + i]
    return mixed(out)
