"""Document quality from random-indexing word vectors and a small network.

Every word form has a fixed sparse random index vector. The vector of a form is
the sum of the index vectors of its neighbours, over all documents, so forms
used alike get similar vectors. Rare forms share rows of the table by their
hash. Beside its letters a form has a shape: its case, the mark behind it, and
whether it repeats the form before; shapes have rows and neighbours of their
own. A document is pooled into the mean and spread of its vectors.

A network with one hidden layer, trained on labelled documents, turns pooled
vectors into probabilities, which a temperature fitted on documents kept out of
training calibrates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitat.llm.frames import fresh_prefix, summed_over_tasks
from habitat.llm.words import Words, letters_and_digits, split_words, text_runs

FORMS = 4096
SHAPES = 256
DIMENSIONS = 32
# Mean and spread of word and shape vectors, number of words, and bytes per word.
FEATURES = 4 * DIMENSIONS + 2
MAX_LABELLED = 20_000

_NONZERO = 4


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the few entries of each row's random index vector."""
    random = np.random.default_rng(7)
    rows = FORMS + SHAPES
    return random.integers(0, DIMENSIONS, (rows, _NONZERO)), random.choice([-1.0, 1.0], (rows, _NONZERO))


def _rows(words: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of the form and of the shape of every word."""
    forms = (words.hashes >> np.uint64(40)).astype(np.int64) % FORMS
    padded = np.append(data, [32, 32]).astype(np.int64)
    first, second = padded[words.starts], padded[words.starts + 1]
    upper = ((first >= 65) & (first <= 90)) + 2 * ((second >= 65) & (second <= 90))
    after, later = padded[words.ends], padded[words.ends + 1]
    marks = np.where(after <= 32, 0, after % 13 + 1) + 14 * (later == after)
    same = np.zeros(len(forms), np.int64)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    return forms, FORMS + (upper + 4 * same + 8 * marks) % SHAPES


def word_vectors(documents: DataFrame, text_col: str = "text") -> np.ndarray:
    """Vectors of all table rows, from the neighbours of every word of every document.

    Tasks add up their own tables, of a fixed size, before anything is moved.
    """

    size = (FORMS + SHAPES) * DIMENSIONS

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        places, signs = _index_vectors()
        table = np.zeros(size)
        for batch in batches:
            for _, offsets, data in text_runs(batch.column(0)):
                words = split_words(offsets, data, letters_and_digits())
                forms, shapes = _rows(words, data)
                pairs = [(forms[1:], forms[:-1]), (forms[:-1], forms[1:]), (shapes, forms), (shapes[1:], shapes[:-1])]
                for row, near in pairs:
                    for k in range(_NONZERO):
                        at = row * DIMENSIONS + places[near, k]
                        table += np.bincount(at, signs[near, k], len(table))
        return table

    table = summed_over_tasks(documents.select(text_col), count, size).reshape(-1, DIMENSIONS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text the mean and spread of its word and shape vectors, and its length."""
    out = []
    for _, offsets, data in text_runs(column):
        words = split_words(offsets, data, letters_and_digits())
        counts = np.diff(words.offsets)
        features = np.zeros((len(counts), FEATURES), np.float32)
        full = np.flatnonzero(counts)
        n = counts[full, None]
        for i, rows in enumerate(_rows(words, data)):
            found = vectors[rows]
            for j, values in enumerate((found, found * found)):
                if len(full):
                    at = (2 * i + j) * DIMENSIONS
                    features[full, at : at + DIMENSIONS] = np.add.reduceat(values, words.offsets[:-1][full]) / n
        features[:, -2] = np.log1p(counts)
        features[:, -1] = np.diff(offsets) / np.maximum(counts, 1) / 10
        out.append(features)
    return np.concatenate(out) if out else np.zeros((0, FEATURES), np.float32)


class Network:
    """A network with one hidden layer and calibrated probabilities."""

    def __init__(self, hidden: int = 32, rounds: int = 400, seed: int = 3):
        self.hidden, self.rounds, self.seed = hidden, rounds, seed

    def fit(self, features: np.ndarray, labels: np.ndarray) -> Network:
        """Train on four fifths of the rows and fit the temperature on the rest."""
        random = np.random.default_rng(self.seed)
        self.mean = features.mean(0) if len(features) else np.zeros(features.shape[1])
        self.scale = features.std(0) + 1e-3 if len(features) else np.ones(features.shape[1])
        width = features.shape[1]
        self.weights = [
            random.normal(0, width**-0.5, (width, self.hidden)),
            np.zeros(self.hidden),
            random.normal(0, self.hidden**-0.5, self.hidden),
            np.zeros(1),
        ]
        self.temperature = 1.0
        if len(set(labels.tolist())) < 2:
            self.weights[2][:] = 0
            self.weights[3][:] = 5.0 * (2 * labels.mean() - 1) if len(labels) else 0.0
            return self
        kept = random.random(len(labels)) < 0.2
        x, y = ((features - self.mean) / self.scale)[~kept], labels[~kept].astype(float)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, self.rounds + 1):
            rows = random.integers(0, len(y), min(len(y), 1024))
            for i, slope in enumerate(self._slopes(x[rows], y[rows])):
                first, second = moments[i]
                first += 0.1 * (slope - first)
                second += 0.001 * (slope * slope - second)
                change = first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
                self.weights[i] = self.weights[i] - 0.01 * change
        if kept.any():
            margins, truth = self.margins(features[kept]), labels[kept]
            options = np.geomspace(0.25, 8, 60)
            losses = [np.logaddexp(0, np.where(truth > 0, -margins, margins) / t).mean() for t in options]
            self.temperature = float(options[int(np.argmin(losses))])
        return self

    def _slopes(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        inner = np.maximum(x @ self.weights[0] + self.weights[1], 0)
        error = (1 / (1 + np.exp(-np.clip(inner @ self.weights[2] + self.weights[3], -30, 30))) - y) / len(y)
        back = np.outer(error, self.weights[2]) * (inner > 0)
        decay = 1e-4
        return [
            x.T @ back + decay * self.weights[0],
            back.sum(0),
            inner.T @ error + decay * self.weights[2],
            error.sum(keepdims=True),
        ]

    def margins(self, features: np.ndarray) -> np.ndarray:
        inner = np.maximum((features - self.mean) / self.scale @ self.weights[0] + self.weights[1], 0)
        return inner @ self.weights[2] + self.weights[3]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(features) / self.temperature, -30, 30)))


def quality_scores(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    score_col: str = "score",
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """``documents`` with the probability that each is of good quality.

    ``labels`` (``id_col``, ``label_col`` 0 or 1) names the documents to learn
    from, of which at most ``max_labelled`` are used, chosen by a hash of their
    ids; null labels are ignored. Without labels every score is 0.5. Word
    vectors come from all documents. Null and empty texts are scored as texts
    without words. A column already named ``score_col`` is replaced.
    """
    vectors = documents.sparkSession.sparkContext.broadcast(word_vectors(documents, text_col))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = known.dropna().groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(max_labelled)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [row.tobytes() for row in _pooled(batch.column("text"), vectors.value)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(values, pa.binary())], ["label", "pooled"])

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(known), "id").select("label", "text").mapInArrow(pool, "label int, pooled binary").collect()
    rows.sort(key=lambda r: (r["pooled"], r["label"]))
    features = np.frombuffer(b"".join(r["pooled"] for r in rows), np.float32).reshape(len(rows), FEATURES)
    network = documents.sparkSession.sparkContext.broadcast(Network().fit(features, np.array([r["label"] for r in rows])))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.value.probabilities(_pooled(texts, vectors.value)).astype(float))

    return documents.withColumn(score_col, score(text_col))


def good_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.5, **options) -> DataFrame:
    """The documents whose quality score reaches ``threshold``, with their own columns."""
    score = fresh_prefix(documents) + "score"
    scored = quality_scores(documents, labels, score_col=score, **options)
    return scored.where(F.col(score) >= threshold).select(*documents.columns)
