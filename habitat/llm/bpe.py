"""Encode and decode texts with a byte-pair vocabulary that marks word ends.

Merging only ever builds tokens of the vocabulary. So where two neighbouring
bytes stand side by side inside no token, every encoding has a boundary, and
the text can be cut there before anything is merged. The fragments are short
however long the text is, repeat often, and are encoded independently of each
other; their ids one after another are those of the whole text.

White space is such a boundary too, as no token contains any: a word's ids
depend on nothing around it and are looked up once they are known.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Words and fragments up to this length are remembered, so many of each at most.
_MAX_REMEMBERED = 64
_MAX_ENTRIES = 200_000
# Texts decoded at a time.
_ROWS = 256


class WordVocabulary:
    """The contents of a ``tokenizer.json`` whose tokens end words with a suffix.

    How texts are normalised and split into words is taken from the file. A
    vocabulary with features that this class does not know is refused.
    """

    def __init__(self, contents: str):
        described = json.loads(contents)
        model, added = described["model"], described["added_tokens"]
        self.suffix = model["end_of_word_suffix"]
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        known = not any(t[flag] for t in added for flag in flags) and not any(re.search(r"\s", t["content"]) for t in added)
        if not self.suffix or not known or described["decoder"] or model["unk_token"] or model["continuing_subword_prefix"]:
            raise ValueError("the vocabulary has features that are not supported")
        ids = model["vocab"]
        self.added = {t["content"]: t["id"] for t in added}
        self.added_pattern = re.compile(f"({'|'.join(sorted(map(re.escape, self.added), key=len, reverse=True)) or '(?!)'})")
        self._read_merges(model["merges"], ids)
        self._read_text_rules(described)
        self.known_words: dict[bytes, bytes] = {}
        self.known_fragments: dict[str, bytes] = {}

    def _read_merges(self, merges: list, ids: dict[str, int]) -> None:
        """Ranks and results of the merges, and the pairs of bytes that stand side by side inside tokens."""
        parts = {token for token in ids if len(token.removesuffix(self.suffix)) == 1}
        self.first_ids = {token: ids[token] for token in parts}
        ends = {token: (token, token) for token in parts}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        self.joined: set[str] = set()
        for rank, merge in enumerate(merges):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.merges[ids[left], ids[right]] = rank, ids[left + right]
            # Two bytes are neighbours inside a token only where a merge has joined them.
            self.joined.add(ends[left][1] + ends[right][0])
            ends[left + right] = ends[left][0], ends[right][1]

    def _read_text_rules(self, described: dict) -> None:
        rules = Tokenizer.from_str(json.dumps(described | {"model": described["model"] | {"vocab": {}, "merges": []}}))
        self.normalizer, self.splitter = rules.normalizer, rules.pre_tokenizer
        pattern = described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(pattern)

    def encode(self, text: bytes) -> bytes:
        """Ids of a text in UTF-8, as 32-bit numbers."""
        known = self.known_words
        return b"".join([known.get(word) or self._encode_word(word) for word in text.split()])

    def _encode_word(self, word: bytes) -> bytes:
        """Ids of a text without ASCII white space."""
        out = []
        for piece in self.added_pattern.split(word.decode()):
            if piece in self.added:
                out.append(array("i", [self.added[piece]]).tobytes())
                continue
            for part in self._split(piece):
                # A word that is one fragment is known by the same name as that fragment.
                out.append(self.known_fragments.get(part + self.suffix) or self._encode_fragments(part))
        found = b"".join(out)
        if len(word) <= _MAX_REMEMBERED:
            _remember(self.known_words, word, found)
        return found

    def _encode_fragments(self, word: str) -> bytes:
        out = []
        for fragment in self._fragments(word):
            ids = self.known_fragments.get(fragment)
            if ids is None:
                ids = array("i", self._merge(fragment)).tobytes()
                if len(fragment) <= _MAX_REMEMBERED:
                    _remember(self.known_fragments, fragment, ids)
            out.append(ids)
        return b"".join(out)

    def _split(self, text: str) -> list[str]:
        """Words of a text, one character for each of their bytes."""
        if text.isascii() and text.isprintable():
            # Such characters stand for themselves; the file's rules then come down to this.
            return self.pattern.findall(text.lower())
        return [word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def _fragments(self, word: str) -> list[str]:
        """The word cut at every pair of bytes that no token contains; the last fragment has the suffix."""
        last = len(word) - 1
        cuts = [i for i in range(1, last) if word[i - 1 : i + 1] not in self.joined]
        if last > 0 and word[last - 1 :] + self.suffix not in self.joined:
            cuts.append(last)
        word += self.suffix
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _merge(self, fragment: str) -> list[int]:
        """Join neighbours while a merge applies: the earliest merge of the vocabulary first, from the left."""
        inner = fragment.removesuffix(self.suffix)
        symbols = list(inner)
        if len(inner) < len(fragment):
            symbols[-1] += self.suffix
        ids = [self.first_ids[s] for s in symbols if s in self.first_ids]
        merges = self.merges
        waiting = [(*merges[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        if not waiting:
            return ids
        heapify(waiting)
        after = [*range(1, len(ids)), -1]
        before = list(range(-1, len(ids) - 1))
        while waiting:
            _, new, i, pair = heappop(waiting)
            j = after[i]
            if j < 0 or ids[i] != pair[0] or ids[j] != pair[1]:
                continue
            k, h = after[j], before[i]
            ids[i], ids[j], after[i], after[j] = new, -1, k, -1
            if k >= 0:
                before[k] = i
                pair = new, ids[k]
                if pair in merges:
                    heappush(waiting, (*merges[pair], i, pair))
            if h >= 0:
                pair = ids[h], new
                if pair in merges:
                    heappush(waiting, (*merges[pair], h, pair))
        return [i for i in ids if i >= 0]


def _remember(known: dict, key: bytes | str, value: bytes) -> None:
    if len(known) >= _MAX_ENTRIES:
        known.clear()
    known[key] = value


@lru_cache(maxsize=2)
def word_vocabulary(contents: str) -> WordVocabulary:
    return WordVocabulary(contents)


def encode_texts(texts: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``texts`` with the token ids of ``text_col``; ``vocabulary`` is the text of the vocabulary file.

    Null and empty texts have no tokens. A column already named ``ids_col`` is replaced.
    """
    shipped = texts.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [c for c in texts.columns if c != ids_col]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_vocabulary(shipped.value)
        for batch in batches:
            ids = [words.encode(text.as_py() or b"") for text in batch.column(text_col).cast(pa.binary())]
            offsets = pa.array(np.cumsum([0, *map(len, ids)]) // 4, pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists], [*kept, ids_col])

    schema = texts.select(*kept, F.array(F.lit(0)).alias(ids_col)).schema
    return texts.mapInArrow(encode, schema)


@lru_cache(maxsize=2)
def vocabulary_tokens(contents: str) -> pa.Array:
    """Tokens at the places that their ids name; null where there is none."""
    described = json.loads(contents)
    ids = described["model"]["vocab"] | {t["content"]: t["id"] for t in described["added_tokens"]}
    tokens = [None] * (max(ids.values(), default=0) + 1)
    for token, i in ids.items():
        tokens[i] = token
    return pa.array(tokens, pa.string())


def join_tokens(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The tokens of every list of ids, joined by blanks; ids without a token are passed over."""
    lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
    flat = ids.flatten()
    found = tokens.take(pc.if_else(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(tokens))), flat, None))
    valid = found.is_valid().to_numpy(zero_copy_only=False)
    ends = np.cumsum(np.append(0, valid))[np.cumsum(np.append(0, lengths))]
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.drop_null()), " ")


def decoded(spark: SparkSession, ids: Column | str, vocabulary: str) -> Column:
    """The tokens of an id column, joined by blanks. Null and unknown ids have none."""
    shipped = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        tokens = vocabulary_tokens(shipped.value)
        parts = [join_tokens(lists[i : i + _ROWS], tokens) for i in range(0, len(lists), _ROWS)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decode(ids)
