"""What filters remove in every order, against running every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np

from habitat.llm import filter_audit

# Made up for the test: texts at and next to each limit.
WORDS = " ".join(f"w{i}" for i in range(200))
TEXTS = {
    1: (WORDS, "en"), 2: (WORDS, "fr"), 3: (WORDS + " w", "en"), 4: ("a b " * 200, "en"), 5: ("X" * 25 + WORDS, None),
    6: (WORDS + " #", ""), 7: (None, "en"), 8: ("", "fr"), 9: (" \n", "fr"), 10: ("Aa " * 300 + "|", "en"), 11: (WORDS, "en"),
    12: (" ".join(["x", "y"] * 100), "en"), 13: ("é" * 96 + "ABC", "en"), 14: ("é" * 97 + "ABC", "en"), None: (WORDS, "en"),
}
LABELS = [(1, 1, 0), (2, 1, 1), (11, 1, 0), (7, 0, 1), (10, None, 1), (10, 0, None), (None, 1, 1), (99, 1, 1)]


def failures(doc_id):
    text = TEXTS[doc_id][0] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, (t, _) in TEXTS.items())
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search(r"[#$%&*|]", text),
        "E": copy,
    }
    return {name for name, failed in tests.items() if failed}


def brute_audit():
    failed = {i: failures(i) for i in TEXTS}
    good = {i for i, q, _ in LABELS if q and i}
    toxic = {i for i, _, t in LABELS if t and i}
    out = {}
    for part in {lang or "" for _, lang in TEXTS.values()}:
        removed_by = Counter()
        for order in permutations("ABCDE"):
            left = [i for i in TEXTS if (TEXTS[i][1] or "") == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
                removed_by[name] += len(gone)
                failing = sum(name in failed[i] for i in everyone)
                only = sum(failed[i] == {name} for i in everyone)
                lost = len(good & set(gone)), len(toxic & set(gone))
                out[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), only, *lost)
        for (p, order, step), row in out.items():
            if p == part:
                out[p, order, step] = (*row, removed_by[order[step - 1]])
    return out


def test_every_order(spark):
    documents = spark.createDataFrame([(i, t, lang, "x") for i, (t, lang) in TEXTS.items()], "doc_id bigint, text string, lang string, failed string")
    labels = spark.createDataFrame(LABELS, "doc_id bigint, quality int, toxic int")
    found = filter_audit.audit_filters(documents, labels).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == brute_audit()
    assert len(found) == 3 * 600
    assert filter_audit.audit_filters(documents.where("false"), labels).count() == 0
    # A repeated row is no copy of itself.
    twice = filter_audit.surviving_documents(documents.where("doc_id = 1").union(documents.where("doc_id = 1")), labels.where("false"))
    assert {r["documents"] for r in twice.collect()} == {2}


def test_bits_are_counted_exactly():
    words = np.random.default_rng(3).integers(0, 1 << 32, 1001, dtype=np.uint32)
    for n in (0, 1, 2, 3, 7, 1001):
        assert filter_audit.bit_counts(words[:n]).tolist() == [int((words[:n] >> b & 1).sum()) for b in range(32)]
