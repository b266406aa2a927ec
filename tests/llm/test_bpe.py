"""Token ids and decoded text against those of the tokenizers library."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from habitat.llm import bpe

FILE = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(str(FILE))
# Made up for the test: marks, odd spaces, letters that change when lower-cased or composed, one very long word.
TEXTS = ["", " \n", "It's <|endoftext|>x<|startoftext|", "ΑΣ İı é Å ﬁ", "日本語。テスト" * 300, "a" * 5000, "1234.5 </w> x</w>", "\x00\x1c\x85 \x7f"]


def expected(text):
    ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
    return ids, LIBRARY.decode(ids, skip_special_tokens=False)


def test_encoded_and_decoded_texts(spark):
    rows = [(i, text, "x") for i, text in enumerate([*TEXTS, None, TEXTS[2]])]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    vocabulary = FILE.read_text()
    found = bpe.encode_texts(texts, vocabulary).withColumn("ids_text", bpe.decoded(spark, "ids", vocabulary)).collect()
    assert {r["doc_id"]: (r["ids"], r["ids_text"]) for r in found} == {i: expected(text) for i, text, _ in rows}
    assert bpe.encode_texts(texts.where("false"), vocabulary).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text())
def test_any_text_has_the_same_ids(text):
    try:
        data = text.encode()
    except UnicodeEncodeError:
        return
    assert np.frombuffer(bpe.word_vocabulary(FILE.read_text()).encode(data), np.int32).tolist() == expected(text)[0]


def test_text_is_cut_only_where_no_token_joins_two_bytes():
    words = bpe.word_vocabulary(FILE.read_text())
    assert words._fragments("the") == ["the</w>"]
    assert "".join(words._fragments("ĉqxĉĉ")) == "ĉqxĉĉ</w>"
    inside = {token[i : i + 2] for token in LIBRARY.get_vocab() if "</w>" not in token and "<|" not in token for i in range(len(token) - 1)}
    assert inside <= words.joined


def test_unknown_ids_are_passed_over():
    lists = pa.array([[1, -1, 10**6, 2], None, [], [None, 49407]], pa.list_(pa.int32()))
    assert bpe.join_tokens(lists, bpe.vocabulary_tokens(FILE.read_text())).to_pylist() == ['" #', "", "", "<|endoftext|>"]


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError):
        bpe.WordVocabulary(FILE.read_text().replace('"lstrip":false', '"lstrip":true').replace('"lstrip": false', '"lstrip": true'))
