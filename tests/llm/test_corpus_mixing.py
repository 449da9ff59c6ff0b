"""Mixing, sharding, chat rendering and archive records on small made-up rows."""

from __future__ import annotations

import json
import random
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sevcast.llm import chat, mixing, sharding, text, web_archive

DOCS = "doc_id bigint, text string, source string"


def targets_by_hand(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    capped: dict = {}
    while True:
        free = [s for s in order if s not in capped]
        rest = sum(sizes.values()) - sum(capped.values())
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        if not over:
            return capped | share
        capped |= {s: 3 * sizes[s] for s in over}


# Small blocks leave few documents to land with, so the mix may miss by one document (under 200 words).
@pytest.mark.parametrize("block_rows, most_missing", [(4096, 20), (40, 200)])
def test_mix_meets_targets(spark, monkeypatch, block_rows, most_missing):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", block_rows)
    rng = random.Random(1)
    rows = [(i, " ".join("w" * rng.randrange(1, 200)), rng.choice(["a", "a", "a", "a", "B", "é", "z", None])) for i in range(900)]
    rows += [(2000, "few words", "tiny"), (2001, None, "none"), (2002, "x y", "a"), (2002, "x y", "a")]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix_sources(docs, ["doc_id"]).collect()
    assert len(got) == len(rows)
    source = {i: s for i, _, s in rows}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r["size"] * r.copies
        target[source[r.doc_id]] = r.target
        assert 0 <= r.copies <= 3
    assert target == pytest.approx(targets_by_hand(dict(sizes)))
    assert all(abs(taken[s] - target[s]) <= most_missing for s in sizes)
    again = mixing.mix_sources(docs.repartition(7), ["doc_id"]).collect()
    assert sorted((r.doc_id, r.copies) for r in got) == sorted((r.doc_id, r.copies) for r in again)


def test_long_document_is_balanced_beside_a_large_source(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 200)
    rng = random.Random(3)
    text = lambda n: " ".join("w" * n)
    rows = [(i, text(rng.randrange(50, 150)), "a" if i < 100 else "b") for i in range(700)]
    rows += [(1000, text(20_000), "a"), (1001, text(5000), "b")]
    got = mixing.mix_sources(spark.createDataFrame(rows, DOCS), ["doc_id"]).collect()
    source = {i: s for i, _, s in rows}
    for own in ("a", "b"):
        taken = sum(r["size"] * r.copies for r in got if source[r.doc_id] == own)
        assert abs(taken - next(r.target for r in got if source[r.doc_id] == own)) <= 50


def test_mix_of_nothing(spark):
    assert mixing.mix_sources(spark.createDataFrame([], DOCS), ["doc_id"]).count() == 0
    assert mixing.mix_sources(spark.createDataFrame([(1, None, "a")], DOCS), ["doc_id"]).first().copies == 0


def test_moves_keep_expected_size():
    sizes = [float(random.Random(2).randrange(1, 50)) for _ in range(40)]
    chances = [0.3] * 40
    totals = [sum(s * p for s, p in zip(sizes, mixing.move_chances(sizes, chances, seed, False))) for seed in range(20)]
    assert totals == pytest.approx([0.3 * sum(sizes)] * 20)


def test_shards_grow_only_into_the_new_one(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "'é' as text", "1 as size", "2 as shard")
    got = sharding.assign_shards(docs, 24).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r["size"] == 10 and r.grown_shard in (r.shard, 24)
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 120 < sum(r.grown_shard == 24 for r in got) < 290
    smaller = {r.doc_id: r.grown_shard for r in sharding.assign_shards(docs, 23).collect()}
    assert smaller == {r.doc_id: r.shard for r in got}


def test_odd_rows_get_shards(spark):
    docs = spark.createDataFrame([(None, None), (None, "a"), (1, "b"), (1, "b")], "doc_id bigint, text string")
    got = sharding.assign_shards(docs, 1).collect()
    assert sorted(r.slot for r in got) == [0, 1, 2, 3] and {r["size"] for r in got} == {8, 9}
    assert sharding.assign_shards(docs.limit(0), 3).count() == 0


# Made-up chat turns for the test.
TURNS = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"),
         (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (2, 2, "user", "bye <|im_end|>"),
         (3, 0, "user", "hi"), (3, 1, "assistant", "hello"), (3, 2, "user", "bye <|im_end|>"),
         (4, 0, "user", "hi"), (4, 1, "assistant", "other"), (4, 1, "assistant", "other"),
         (5, 0, None, None), (6, None, "user", "no number")]


@pytest.mark.parametrize("part_turns", [1024, 2])
def test_snapshots_collapse(spark, monkeypatch, part_turns):
    monkeypatch.setattr(chat, "PART_TURNS", part_turns)
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    texts, copies = defaultdict(str), {}
    for r in sorted(chat.render_conversations(turns).collect(), key=lambda r: (r.conv_id, r.part)):
        texts[r.conv_id] += r.text
        copies[r.conv_id] = r.n_copies
    assert copies == {2: 2, 4: 1, 5: 1, 6: 1}
    assert texts[2] == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
                        "<|im_start|>user\nbye <| im_end|><|im_end|>\n")
    assert texts[4].count("other") == 1 and texts[5] == "<|im_start|>unknown\n<|im_end|>\n"
    assert chat.render_conversations(turns.limit(0)).count() == 0


def test_missing_values_keep_conversations_apart(spark):
    # Made-up turns; the extra column has the name of a result column.
    turns = [(None, 0, "user", "hello", 9), (None, 1, "assistant", "hi", 9), (1, 0, None, "user", 9), (2, 0, "user", None, 9), (3, None, "user", "x", 9)]
    got = chat.render_conversations(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string, n_copies int")).collect()
    assert {(r.conv_id, r.n_turns, r.n_copies) for r in got} == {(None, 2, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1)}


def test_archive_records_refer_to_their_response(spark):
    # A made-up page with hidden parts, entities and a charset of its own.
    html = "<html><head><title>A &amp; B</title><style>p{}</style></head><body><p>Café 1 &lt; 2<br>next<script>no()</script></p><a href='/x?a=1&amp;b'>go</a></body>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n\r\n" + html.encode("latin-1")
    rows = [("<urn:1>", "http://a/", "2025-01-01T00:00:00Z", bytearray(block)), ("<urn:2>", None, None, None)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, block binary")
    got = {(r.refers_to, r.record_type): r for r in web_archive.derive_records(responses).collect()}
    assert len(got) == 4
    text, facts = got["<urn:1>", "conversion"], got["<urn:1>", "metadata"]
    assert text.block == "Café 1 < 2\nnext\ngo" and text.content_length == len(text.block.encode())
    found = json.loads(facts.block)
    assert found["title"] == "A & B" and found["links"] == ["/x?a=1&b"] and found["headers"][1:] == [["Set-Cookie", "a"], ["Set-Cookie", "b"]]
    assert facts.source_digest == text.source_digest == found["payload_digest"] == web_archive.digest(html.encode("latin-1"))
    assert "WARC-Refers-To: <urn:1>\r\n" in text.header and f"WARC-Block-Digest: {web_archive.digest(text.block.encode())}" in text.header
    assert got["<urn:2>", "conversion"].block == "" and "WARC-Target-URI" not in got["<urn:2>", "conversion"].header
    assert web_archive.derive_records(responses.limit(0)).count() == 0


@pytest.mark.parametrize("piece", ["<!--", "<script>", "<a ", "<a href='", "<title>", "</head ", "<"])
def test_unclosed_markup_takes_linear_time(piece):
    # Deliberately broken pages, made up for the test: about 1 MB of one piece.
    page = piece * (1_000_000 // len(piece))
    began = time.process_time()
    web_archive.visible_text(page), web_archive.page_title(page), web_archive.page_links(page)
    assert time.process_time() - began < 10


def test_unclosed_parts_hide_nothing_else():
    page = "a<!--g-->b <script>d<p title=x>e</script >f<style>h<!-- i > j < 5 <b"
    assert web_archive.visible_text(page) == "a b fh j < 5 <b"


def test_repeated_rows_and_ids_are_placed_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(text, "COPIES_AT_ONCE", 16)
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 64)
    rows = [(7, "same words here", "a")] * 300 + [(7, f"other {i}", "a") for i in range(300)] + [(i, "x y", "b") for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    numbered = text.number_copies(docs, "copy").groupBy(*docs.columns).agg(F.sort_array(F.collect_list("copy")).alias("all")).collect()
    assert len(numbered) == 901 and all(r["all"] == list(range(len(r["all"]))) for r in numbered)
    mix = mixing.mix_sources(docs, ["doc_id"]).collect()
    assert len(mix) == len(rows)
    taken = defaultdict(int)
    for r in mix:
        taken[r.target] += r["size"] * r.copies
    assert all(abs(words - target) <= 3 for target, words in taken.items())
    slots = sorted(r.slot for r in sharding.assign_shards(docs, 1).collect())
    assert slots == list(range(len(rows)))
