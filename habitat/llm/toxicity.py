"""Toxicity of documents from a support vector machine on a subsequence string kernel.

The kernel compares words by the subsequences of two to four letters they
share, each weighted down for every letter it skips; characters that are no
letters are skipped freely. Characters inserted into an insult, a letter replaced
by a mark, or an unusual ending therefore change little.

The machine learns from labelled sentences, which inherit their document's
label. The word that speaks most clearly for a sentence's label stands for it.
Nyström landmarks, words of both kinds, approximate the kernel. As the kernel
is a sum over subsequences, the trained machine folds into one weight per
subsequence, and scoring a text is a series of table lookups over its letters.
A document is as toxic as its most toxic word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitat.llm.frames import materialized
from habitat.llm.words import not_white, split_words, text_runs

DECAY = 0.8
MAX_SKIP = 3
LANDMARKS = 400
MAX_DOCUMENTS = 12_000
CLEAN_WORDS = 60_000

_BETWEEN = "[\\s.!?,;:\"()]+"
_LETTERS = 32
_ORDERS = (2, 3, 4)
_LONGEST = 64


@lru_cache(maxsize=1)
def _character_codes() -> np.ndarray:
    """a-z in either case are 1-26, letters beyond ASCII share 27-31, all other characters are 0: skipped, never matched."""
    codes = np.fromiter((27 + ord(c.lower()[0]) % 5 if c.isalpha() else 0 for c in map(chr, range(0x110000))), np.int32)
    codes[65:91] = codes[97:123] = np.arange(1, 27)
    return codes


def _codes(data: np.ndarray) -> np.ndarray:
    """Code of each UTF-8 character at its first byte, 0 at the others."""
    table = _character_codes()
    codes = np.where(data < 128, table[data], 0)
    at = np.flatnonzero(data >= 0xC0)
    if len(at):
        size = 2 + (data[at] >= 0xE0) + (data[at] >= 0xF0)
        point = data[at] & (0x7F >> size)
        for i in range(1, 4):
            byte = data[np.minimum(at + i, len(data) - 1)] & 0x3F
            point = np.where(size > i, point << 6 | byte, point)
        codes[at] = table[np.minimum(point, len(table) - 1)]
    return codes


# Distances of the later letters from the first, and the weight, for each way to skip up to MAX_SKIP letters.
_WAYS = [
    (np.cumsum(gaps) + np.arange(1, order), DECAY ** sum(gaps))
    for order in _ORDERS
    for gaps in product(range(MAX_SKIP + 1), repeat=order - 1)
    if sum(gaps) <= MAX_SKIP
]


def _norms() -> np.ndarray:
    """Kernel norm of a word by its number of letters, were all its subsequences different."""
    lengths = np.arange(_LONGEST + 1)
    total = sum(np.maximum(lengths - steps[-1], 0) * weight**2 for steps, weight in _WAYS)
    return np.sqrt(np.maximum(total, 1.0))


_NORMS = _norms()


def _subsequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(words, subsequence codes, normalised weights) for each way to skip; words do not overlap and are in order."""
    codes = _codes(data)
    at = np.flatnonzero(codes)
    word = np.searchsorted(starts, at, "right") - 1
    inside = (word >= 0) & (at < ends[word])
    word, codes = word[inside], codes[at[inside]]
    scale = 1 / _NORMS[np.minimum(np.bincount(word, minlength=len(starts)), _LONGEST)]
    for steps, weight in _WAYS:
        size = max(len(codes) - steps[-1], 0)
        value = codes[:size]
        for step in steps:
            value = value * _LETTERS + codes[step : step + size]
        full = np.flatnonzero(word[:size] == word[steps[-1] :][:size])
        yield word[full], value[full], weight * scale[word[full]]


def word_scores(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Decision value of every word under ``weights`` for subsequences."""
    sums = np.zeros(len(starts))
    if len(starts):
        for word, value, weight in _subsequences(data, starts, ends):
            sums += np.bincount(word, weight * weights[value], len(starts))
    return sums


def _laid_out(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all words with the start and end of each."""
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) + 1 for w in words], dtype=np.int64) - 1
    return data, np.concatenate([[0], ends + 1])[: len(words)], ends


def _kernel_rows(words: list[str]) -> tuple[np.ndarray, ...]:
    """(word, subsequence, normalised weight) of all subsequences, ordered by word."""
    word, value, weight = (np.concatenate(part) for part in zip(*_subsequences(*_laid_out(words))))
    order = np.argsort(word, kind="stable")
    return word[order], value[order], weight[order]


def _kernel(words: list[str], marks: list[str], block: int = 20_000) -> np.ndarray:
    """Kernel values of all words with all marks."""
    mark, value, weight = _kernel_rows(marks)
    known, place = np.unique(value, return_inverse=True)
    table = np.bincount(place * len(marks) + mark, weight, len(known) * len(marks)).reshape(-1, len(marks))
    word, value, weight = _kernel_rows(words)
    shared = np.isin(value, known)
    word, place, weight = word[shared], np.searchsorted(known, value[shared]), weight[shared]
    out = np.zeros((len(words), len(marks)))
    for first in range(0, len(word), block):
        part = slice(first, first + block)
        new = np.flatnonzero(np.diff(word[part], prepend=-1))
        out[word[part][new]] += np.add.reduceat(table[place[part]] * weight[part, None], new)
    return out


def _machine(toxic: list[str], clean: list[str], importance: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of subsequences and the bias of a machine for two lists of words.

    Half of the landmarks are toxic words where there are as many. The squared
    hinge loss is minimised by Newton steps.
    """
    words = [*toxic, *clean]
    half = min(len(toxic), LANDMARKS // 2)
    marks = toxic[:half] + clean[: -LANDMARKS + half - 1 : -1]
    values, directions = np.linalg.eigh(_kernel(marks, marks))
    live = values > 1e-6 * values.max()
    root = directions[:, live] / np.sqrt(values[live])
    x = np.column_stack([_kernel(words, marks) @ root, np.ones(len(words))])
    y = np.where(np.arange(len(words)) < len(toxic), 1.0, -1.0)
    cost = np.concatenate([importance * len(clean) / importance.sum(), np.ones(len(clean))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        part = x[active] * cost[active, None]
        target = np.linalg.solve(part.T @ x[active] + 0.05 * np.eye(len(w)), part.T @ y[active])
        if np.allclose(target, w, atol=1e-6):
            break
        w = target
    mark, value, weight = _kernel_rows(marks)
    weights = np.bincount(value, (root @ w[:-1])[mark] * weight, _LETTERS ** max(_ORDERS))
    return weights.astype(np.float32), float(w[-1])


def train_weights(toxic: dict[str, float], clean: list[str], rounds: int = 4, step: int = 1000) -> tuple[np.ndarray, float]:
    """Train on toxic words with their importance and on those clean words that are hardest to tell from them.

    Each round adds the clean words that the last machine rated highest.
    """
    if not toxic or not clean:
        return np.zeros(_LETTERS ** max(_ORDERS), np.float32), -1.0
    used, left = clean[:step], clean[step:]
    text = _laid_out(left)
    added: set[int] = set()
    while True:
        machine = _machine(list(toxic), used, np.array(list(toxic.values())))
        rounds -= 1
        if not rounds or not left:
            return machine
        scores = word_scores(*text, machine[0]) + machine[1]
        hard = [i for i in np.argsort(-scores)[: step + len(added)].tolist() if i not in added and scores[i] > -1][:step]
        if not hard:
            return machine
        added.update(hard)
        used = used + [left[i] for i in reversed(hard)]


def sentence_words(documents: DataFrame) -> DataFrame:
    """Words of labelled documents (``text``, ``label``) with their numbers of toxic and of clean sentences."""
    sentences = documents.select("label", F.explode(F.split(F.lower("text"), "[.!?\\n]+")).alias("sentence"))
    words = sentences.select("label", F.explode(F.array_distinct(F.split("sentence", _BETWEEN))).alias("word"))
    return (
        words.where(F.length("word").between(min(_ORDERS), _LONGEST))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )


def speaking_words(documents: DataFrame) -> tuple[dict[str, float], list[str]]:
    """Words that stand for toxic sentences, with their importance, and words of clean ones.

    A word speaks for toxicity if its share of toxic sentences is beyond chance.
    Each toxic document is represented by the clearest of its words, so words
    that merely accompany an insult, as in copies of a document, drop out.
    """
    texts = documents.dropDuplicates(["text"])
    counts = materialized(sentence_words(texts))
    toxic, clean, kinds = counts.agg(F.sum("toxic"), F.sum("clean"), F.count("word")).first()
    if not toxic or not clean:
        return {}, []
    share = toxic / (toxic + clean)
    # Log likelihood ratio of a word's own share of toxic sentences against the general one.
    n = F.col("toxic") + F.col("clean")
    gain = F.col("toxic") * F.log(F.col("toxic") / n / share) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / n / (1 - share))
    ).otherwise(0.0)
    rated = counts.withColumn("gain", F.when(F.col("toxic") / n > max(0.5, 2 * share), gain).otherwise(0.0))
    speaking = rated.where(F.col("gain") > float(np.log(kinds))).orderBy(F.desc("gain"), "word").limit(LANDMARKS * 10)
    words = F.explode(F.array_distinct(F.split(F.lower("text"), _BETWEEN))).alias("word")
    heard = texts.where("label = 1").select("text", words).join(F.broadcast(speaking), "word")
    clearest = heard.groupBy("text").agg(F.max(F.struct("gain", "word")).alias("best"))
    found = clearest.groupBy("best.word").agg(F.count("text").alias("n")).orderBy(F.desc("n"), "word").limit(LANDMARKS * 4)
    others = rated.where("clean > 0 and gain <= 1")
    common = others.orderBy(F.desc("clean"), "word").limit(CLEAN_WORDS // 60)
    spread = others.orderBy(F.xxhash64("word"), "word").limit(CLEAN_WORDS)
    importance = {r["word"]: float(np.log1p(r["n"])) for r in found.collect()}
    return importance, list(dict.fromkeys(r["word"] for rows in (common, spread) for r in rows.collect()))


def _document_margins(column: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """Highest decision value of any word of each text; the bias for texts without words."""
    out = []
    for _, offsets, data in text_runs(column):
        words = split_words(offsets, data, not_white())
        # Each distinct word is scored once.
        _, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        chosen = np.sort(first)
        scores = word_scores(data, words.starts[chosen], words.ends[chosen], weights) + bias
        values = scores[np.searchsorted(chosen, first)][back]
        best = np.full(len(offsets) - 1, bias)
        full = np.flatnonzero(np.diff(words.offsets))
        if len(full):
            best[full] = np.maximum.reduceat(values, words.offsets[:-1][full])
        out.append(best)
    return np.concatenate(out) if out else np.zeros(0)


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to probabilities (Platt scaling)."""
    x, w = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    up, down = (labels > 0).sum(), (labels <= 0).sum()
    target = np.where(labels > 0, (up + 1) / (up + 2), 1 / (down + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + 1e-3 * w
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    return float(max(w[0], 0.0)), float(w[1])


def toxicity_scores(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    score_col: str = "score",
    max_documents: int = MAX_DOCUMENTS,
) -> DataFrame:
    """``documents`` with the probability that each is toxic.

    ``labels`` (``id_col``, ``label_col`` 0 or 1) names the documents to learn
    from: at most ``max_documents``, up to a quarter of them toxic, chosen by a
    hash of their ids; null labels are ignored. Without labels of both kinds
    all scores are equal. Null and empty texts are scored as texts without
    words. A column already named ``score_col`` is replaced.
    """
    context = documents.sparkSession.sparkContext
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    known = known.groupBy("id").agg(F.max("label").alias("label"))
    picked = [
        known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(most)
        for label, most in ((1, max_documents // 4), (0, max_documents - max_documents // 4))
    ]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    sample = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
    sample = sample.select("text", "label")
    machine = context.broadcast(train_weights(*speaking_words(sample)))

    def margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(_document_margins(batch.column("text"), *machine.value))
            yield pa.RecordBatch.from_arrays([batch.column("label"), found], ["label", "margin"])

    rows = np.array(sorted(tuple(r) for r in sample.mapInArrow(margins, "label int, margin double").collect())).reshape(-1, 2)
    slope, offset = _calibrate(rows[:, 1], rows[:, 0]) if len(rows) else (0.0, 0.0)
    kept = [c for c in documents.columns if c != score_col]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = slope * _document_margins(batch.column(text_col), *machine.value) + offset
            chance = pa.array(1 / (1 + np.exp(-np.clip(found, -30, 30))))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), chance], [*kept, score_col])

    schema = documents.select(*kept, F.lit(0.0).alias(score_col)).schema
    return documents.select(*kept).mapInArrow(score, schema)
