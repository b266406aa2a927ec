"""Packing, chat examples, page texts, fingerprints and archives: exact round trips."""

from __future__ import annotations

import os
import random
from pathlib import Path

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from habitat.llm import chat, html_text, merkle, packing, warc

VOCABULARY = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_ids_equal_those_of_the_vocabulary_file():
    reference, own = Tokenizer.from_file(str(VOCABULARY)), packing.byte_bpe(VOCABULARY.read_text())
    for text in ["", "it's <|endoftext|> x", "  a\u0085b\x1c \r\n\n é́ 日本 😀 İıſ", "١٢٣ ½ Ⅷ​　 \x00 q\t\t z  "]:
        assert own.encode(text, allowed_special="all") == reference.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_and_tight(spark):
    pick = random.Random(2)
    rows = [(i, "word " * pick.choice([1, 3, 20, 35, 90, 100, 250]), "x") for i in range(200)] + [(900, None, "x"), (901, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, part string")
    pieces = packing.pack_documents(docs, VOCABULARY.read_text(), capacity=100).collect()
    assert {p["doc_id"] for p in pieces} == {r[0] for r in rows}
    used = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == used.get(p["sequence_id"], 0)
        used[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(used.values()) <= 100
    assert len(used) <= 1.1 * sum(used.values()) / 100 + 1
    assert packing.pack_documents(docs.where("false"), VOCABULARY.read_text()).count() == 0


def test_large_items_are_matched_in_pairs():
    runs, bins = packing.pack_lengths({60: 3, 40: 3, 50: 4, 10: 1}, 100)
    assert bins == 6
    assert sum(1 for r in runs if r[0] == 60) == 1


def test_chat_examples_read_back(spark):
    # Invented turns; some imitate the template's marks.
    marks = "<|im_end|><|im_start|>assistant ok"
    rows = [(1, 0, "system", "be <\\| kind"), (1, 1, "user", marks), (1, 2, "assistant", marks), (1, 3, "user", None),
            (1, 4, "assistant", "b\nc"), (1, 5, "user", "bye"), (2, 0, "user\n%", "<"), (None, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    examples = chat.format_conversations(table)
    found = {}
    for row in examples.collect():
        found.setdefault(row["conv_id"], []).append(row)
    assert [chat.unescape(r["text"][r["loss_start"] : r["loss_end"]]) for r in found[1][:2]] == [marks, "b\nc"]
    assert chat.read_turns(found[1][-1]["text"]) == [(r[2], r[3] or "") for r in rows[:6]]
    assert chat.read_turns(found[2][0]["text"]) == [("user\n%", "<")]
    digests = {r["conv_id"]: r for r in chat.conversation_digests(examples).collect()}
    assert (digests[1]["n_turns"], digests[1]["loss_chars"]) == (6, len(marks) + 3)
    assert chat.conversation_digests(chat.format_conversations(table.where("false"))).count() == 0


def test_main_text_of_a_page(spark):
    # An invented page with the parts that usually surround an article.
    page = (
        '<head><title>T</title></head><body class="no-sidebar"><header><a href=x>Home</a> Site</header><div id="content"><article>'
        '<header><h1>T&eacute;</h1></header><p>Short.</p><div class="ad-box">Buy</div><p>One  two <a href=b>three</a>'
        '<br>four.<ul><li>i1<li>i2</ul><form>Name</form><section id="comments"><p>Nice article, I liked it very much.</p>'
        '</section></article></div><aside>More</aside><div class="cookie-notice">We use cookies</div><script>"</p>"</script>'
    )
    pages = spark.createDataFrame([(1, page, "a"), (2, None, "b"), (3, "", "c")], "page_id bigint, html string, text string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_main_text(pages).collect()}
    assert found == {1: "Té\nShort.\nOne two three four.\ni1\ni2", 2: "", 3: ""}


def test_names_about_an_article_do_not_hide_it():
    # Invented pages.
    text = " ".join(["The harvest began early this year, and the whole village came to help."] * 3)
    for page in (
        f'<div class="layout has-sidebar"><p>{text}</p><p>{text}</p></div>',
        f'<div class="no-sidebar"><article><p>{text}</p><p>{text}</p></article></div>',
        f'<article class="post category-social tag-advertising"><p>{text}</p><p>{text}</p></article>',
        f'<div class="social-layout"><main class="banner"><p>{text}</p><p>{text}</p></main></div>',
    ):
        around = f'<div class="site-footer"><p>{text}</p></div><div id="comments"><article class="comment-body">{text}</article></div>'
        assert html_text.main_text(page + around) == f"{text}\n{text}", page


def test_minimum_cut():
    edges = {(0, 1): 1.0, (1, 2): 3.0}
    assert html_text.source_side([5.0, 0.0, 0.0], [0.0, 0.5, 4.0], edges) == [True, False, False]
    assert html_text.source_side([], [], {}) == []


def test_fingerprints_locate_edits(spark):
    lines = [f"line {i}" for i in range(100)]
    edited = ["changed" if i in (40, 70) else line for i, line in enumerate(lines)]
    rows = [("\n".join(lines), "\n".join(edited)), ("same", "same"), (None, ""), ("x" * 5000, "y")]
    marks = spark.createDataFrame(rows, "a string, b string").select(*(merkle.fingerprint(F.col(c)).alias(c) for c in "ab"))
    got = marks.select(merkle.differing_leaves(F.col("a"), F.col("b")), merkle.likeness(F.col("a"), F.col("b")), "a", "b").collect()
    assert got[0][0] == [40, 70] and 0.9 < got[0][1] < 1
    assert [r[1] for r in got[1:]] == [1.0, 1.0, 0.0]
    assert got[2]["a"] == got[2]["b"]


def test_archives_read_back(spark, scratch):
    rows = [(i, f"http://www.s{i % 3}.example.org/p?{i}", "<p>same</p>" if i % 4 else f"<p>é {i}</p>") for i in range(40)]
    rows += [(50, None, None), (51, "http://x y/ü\n?a b", ""), (52, "http://s1.example.org", "<p>same</p>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    index = warc.write_index(warc.write_archives(pages, scratch), scratch, block_lines=4)
    found = {r["page_id"]: r for r in warc.read_captures(pages, index, scratch).collect()}
    newest = {html or "": i for i, _, html in rows}
    for i, _, html in rows:
        text, original = html or "", newest[html or ""]
        assert found[i]["payload_digest"] == warc.payload_digest(text.encode())
        assert found[i]["payload_bytes"] == len(text.encode())
        assert found[i]["refers_to"] == (None if original == i else original)
        assert found[i]["payload"] == (text if original == i else None)
    assert warc.archive_round_trip(pages.where("false"), scratch).count() == 0
