"""Held-out accuracy of the classifiers, and odd inputs."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from habitat.llm import quality, toxicity

CASES = [(quality.quality_scores, "quality", 0.5, 0.9, 0.8), (toxicity.toxicity_scores, "toxic", 0.3, 0.8, 0.95)]


@pytest.mark.parametrize("score, label, threshold, found, spared", CASES)
def test_held_out_documents(spark, score, label, threshold, found, spared):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score(docs.select("doc_id", "text"), labels.where(~held_out)).join(labels.where(held_out), "doc_id").toPandas()
    said = scored["score"] >= threshold
    assert said[scored[label] == 1].mean() >= found
    assert (~said[scored[label] == 0]).mean() >= spared


@pytest.mark.parametrize("score, label", [case[:2] for case in CASES])
def test_odd_rows_and_missing_labels(spark, score, label):
    rows = [(1, None, 5.0), (2, "", 5.0), (3, "good words here", 5.0), (3, "good words here", 5.0), (None, "x", 5.0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score double")
    for known in ([], [(1, 1), (3, None)], [(1, 1), (2, 0), (3, 0)]):
        got = score(docs, spark.createDataFrame(known, f"doc_id bigint, {label} int")).collect()
        assert len(got) == len(rows)
        assert all(0 <= r["score"] <= 1 for r in got)
    assert score(docs.where("false"), spark.createDataFrame([], f"doc_id bigint, {label} int")).count() == 0


def test_inserted_characters_do_not_hide_a_word():
    clean = [a + b for a in ("than", "ond", "ther", "ing", "lor") for b in ("es", "ati", "heon", "wh", "ed")]
    weights, bias = toxicity.train_weights({"blockhead": 1.0}, clean)
    text = np.frombuffer(b"blockhead bloc.khead BLOCKHEADS thaned", np.uint8)
    starts, ends = np.array([0, 10, 21, 32]), np.array([9, 20, 31, 38])
    scores = toxicity.word_scores(text, starts, ends, weights) + bias
    assert scores[:3].min() > 0 > scores[3]


def test_spaced_masked_and_short_words_are_recognised():
    # Harmless words stand in for insults; the ways to disguise them are made up for the test.
    clean = [a + b for a in ("than", "ond", "ther", "ing", "lor") for b in ("es", "ati", "heon", "wh", "ed")] + ["to", "and", "the"]
    machine = toxicity.train_weights({"blockhead": 1.0, "twit": 1.0, "oaf": 1.0}, clean)
    hidden = ["b·l·o·c·k·h·e·a·d", "b\u200bl\u200bockhead", "bl--ock**head", "t*it", "TW·IT", "oaf", "o.a.f", "bloxxckhead"]
    margins = toxicity._document_margins(pa.array(["ther ond " + w for w in hidden] + ["the lored and", "été"]), *machine)
    assert margins[:-2].min() > 0 > margins[-2:].max()
