"""Quality rules, near duplicates and benchmark leaks against plain Python on small made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from sevcast.llm import decontamination, near_duplicates, quality
from sevcast.llm.components import connected_components
from sevcast.llm.golay import nearby_codewords
from sevcast.session import shared_root

BLANK = r"[^\x20\x09-\x0D]+"
DOCS = "doc_id bigint, text string"
LABELS = "doc_id bigint, quality int, toxic int"


def made_up_text(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


ODD_TEXTS = [None, "", " \t\n", "one", "a b c", "a b c a b c", "x\nx\n\nx\n \n", "# $ % & é é \U0001f600", "a a a a a a", "long " * 30_000]


def test_text_figures(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + [made_up_text(rng, n, 30) for n in (10, 60, 400)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    column = quality.verdict_column(docs)
    judged = quality.judge_quality(docs, spark.createDataFrame([], LABELS))
    got = {r.doc_id: r for r in judged.select(
        "doc_id", f"{column}.*", quality.symbol_count(judged["text"]).alias("symbols"),
        quality.repeated_lines(judged["text"]).alias("lines")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(BLANK, text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(BLANK, x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert (r.symbols, r.lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_equal_hashes_are_found_between_near_ones(spark):
    rng = random.Random(8)
    near = 5 << 40
    hashes = [near + 9, near + 1, near + 9, -near, near + 1, -near - 1, 7] + [rng.getrandbits(62) for _ in range(50)]
    docs = spark.createDataFrame([(hashes,), ([],)], "hashes array<bigint>")
    got = docs.select(quality.repeated_starts(docs["hashes"])).collect()
    assert (got[0][0], got[1][0]) == ([0, 1, 2, 4], [])


def test_five_trusted_documents_are_enough(spark):
    rng = random.Random(9)
    clean = lambda: " ".join(f"w{int(2_000 ** rng.random())}" for _ in range(300))
    junk = lambda: " ".join(f"@@{rng.randrange(400)}" for _ in range(300))
    docs = spark.createDataFrame([(i, junk() if i % 4 == 0 else clean()) for i in range(100)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in (1, 2, 3, 5, 6, 0, 4)], LABELS)
    kept = {r.doc_id for r in quality.judge_quality(docs, labels).where("quality_verdict.kept").collect()}
    assert kept == {i for i in range(100) if i % 4}


def test_every_good_label_is_trusted(spark):
    labels = spark.range(50_000).selectExpr("id as doc_id", "1 as quality", "0 as toxic")
    assert quality.trusted_ids(labels.union(labels)).count() == 50_000


def test_labelled_texts_are_not_copied(spark):
    rng = random.Random(4)
    texts = [" ".join(f"{rng.getrandbits(200):x}" for _ in range(2_000)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(4).localCheckpoint()
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(40)], LABELS)
    written = lambda: sum(f.stat().st_size for f in Path(urlparse(shared_root(spark)).path).rglob("*") if f.is_file())
    before = written()
    assert quality.judge_quality(docs, labels).count() == 40
    assert written() - before < sum(map(len, texts)) / 4


def test_labelled_text_decides_quality(spark):
    rng = random.Random(2)
    good = [(i, made_up_text(rng, 150), 1) for i in range(60)]
    junk = [(100 + i, re.sub(r"w(\d+)", r"@@\1", made_up_text(rng, 150)), 0) for i in range(20)]
    # The extra column has the name that the operator would give its own.
    docs = spark.createDataFrame([(i, t, "mine") for i, t, _ in good + junk], DOCS + ", quality_verdict string")
    labels = spark.createDataFrame([(i, q, 0) for i, _, q in (good + junk)[::2]], LABELS)
    column = quality.verdict_column(docs)
    judged = quality.judge_quality(docs, labels)
    assert judged.columns == [*docs.columns, column]
    assert {r.doc_id for r in judged.where(judged[column]["kept"]).collect()} == {i for i, _, _ in good}


@pytest.mark.parametrize("n_docs", [60, 240, 960])
def test_clean_text_is_kept_however_little_is_labelled(spark, n_docs):
    rng = random.Random(n_docs)
    clean = lambda: " ".join(f"w{int(20_000 ** rng.random())}" for _ in range(150))
    junk = lambda: " ".join(f"@@{rng.randrange(400)}" for _ in range(150))
    texts = [junk() if i % 10 < 2 else clean() for i in range(n_docs)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    labels = spark.createDataFrame([(i, int(i % 10 >= 2), 0) for i in range(n_docs) if i % 20 < 10], LABELS)
    column = quality.verdict_column(docs)
    kept = {r.doc_id for r in quality.judge_quality(docs, labels).where(f"{column}.kept").collect()}
    assert kept == {i for i in range(n_docs) if i % 10 >= 2}


def test_nearby_codewords_share_one():
    codes, starts = nearby_codewords()
    near = lambda v: set(codes[starts[v]:starts[v + 1]])
    rng = random.Random(3)
    for v in [0, 65535] + [rng.randrange(65536) for _ in range(300)]:
        assert all(near(v) & near(v ^ (1 << bit)) for bit in range(16))


def components_by_hand(fingerprints: list[int], most: int) -> dict[int, int]:
    group = {x: x for x in fingerprints}
    for _ in fingerprints:
        before = dict(group)
        for a in group:
            group[a] = min([group[b] for b in group if ((a ^ b) % 2**64).bit_count() <= most])
        if before == group:
            break
    return group


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_links_join_what_all_pairs_join(spark, most):
    rng = random.Random(4)
    signed = lambda x: x - 2**64 if x >> 63 else x
    values = {0, (1 << 63) - 1, signed(1 << 63 | 1)}
    for _ in range(30):
        at = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 9)):
            values.add(signed(at))
            # Chains, so that members of one group can be far apart.
            for bit in rng.sample(range(64), rng.randrange(1, 5)):
                at ^= 1 << bit
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    roots = {r.node: r.root for r in connected_components(near_duplicates.fingerprint_links(rows, most)).collect()}
    assert {v: roots.get(v, v) for v in values} == components_by_hand(sorted(values), most)


def test_wider_radius_is_refused(spark):
    with pytest.raises(ValueError):
        near_duplicates.fingerprint_links(spark.createDataFrame([(1,)], "fingerprint bigint"), 4)


def test_majority_bits_across_chunks(monkeypatch):
    rng = np.random.default_rng(5)
    counts = np.array([0, 3, 0, 17, 1, 40, 0])
    hashes = rng.integers(-2**63, 2**63 - 1, counts.sum(), dtype=np.int64)
    expected = [sum(1 << b for b in range(64) if 2 * sum(int(h) >> b & 1 for h in own) > len(own))
                for own in np.split(hashes, np.cumsum(counts)[:-1])]
    for size in (1, 7, 1000):
        monkeypatch.setattr(near_duplicates, "BITS_AT_ONCE", size)
        assert [int(x) % 2**64 for x in near_duplicates.majority_bits(hashes, counts)] == expected


def test_copies_share_a_group(spark):
    text = made_up_text(random.Random(6), 300)
    rows = [(5, text), (3, text.upper()), (9, "something else entirely"), (7, None), (8, ""), (7, None), (None, text)]
    docs = spark.createDataFrame(rows, DOCS)
    got = near_duplicates.group_near_duplicates(docs, ["doc_id"]).collect()
    assert len(got) == len(rows)
    groups = {(r.doc_id, r.component.doc_id) for r in got if r.doc_id is not None}
    assert {c for i, c in groups if i in (7, 8)} == {7} and (9, 9) in groups
    # A missing id names no group that has others.
    assert {r.component.doc_id for r in got if r.doc_id in (3, 5, None)} == {3}
    assert near_duplicates.group_near_duplicates(docs.limit(0), ["doc_id"]).count() == 0


def test_benchmark_items_are_found(spark):
    rng = random.Random(7)
    items = [(i, made_up_text(rng, n, 5000)) for i, n in enumerate([12, 20, 20, 45, 60])] + [(5, "Two words"), (6, None), (7, " ")]
    inside = lambda x: made_up_text(rng, 80, 5000) + "\n" + x + "  " + made_up_text(rng, 50, 5000)
    edited = items[4][1].split()
    edited[30] = "changed"
    docs = [(0, inside(items[0][1].upper())), (1, items[3][1]), (2, inside(" ".join(edited))), (3, made_up_text(rng, 400, 5000)),
            (4, None), (5, ""), (6, "two"), (7, "here are two words"), (8, inside(items[1][1]) + items[2][1]),
            (9, inside(" ".join(items[3][1].split()[:20])))]
    rows = spark.createDataFrame(docs, DOCS)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    leaks = {r.doc_id: {x.item_id: x for x in r.leaks} for r in rows.select(
        "doc_id", decontamination.benchmark_leaks(rows["text"], benchmark).alias("leaks")).collect()}
    found = {i: set(x) for i, x in leaks.items()}
    assert found == {0: {0}, 1: {3}, 2: {4}, 3: set(), 4: set(), 5: set(), 6: set(), 7: {5}, 8: {1, 2} & found[8] | {1}, 9: set()}
    assert leaks[0][0].first_word == 80 and leaks[0][0].similarity == 1.0
    assert 0.8 <= leaks[2][4].similarity < 1
    assert rows.select(decontamination.benchmark_leaks(rows["text"], benchmark.limit(0)).alias("x")).where("size(x) > 0").count() == 0


def test_leaks_of_repetitive_text_take_bounded_memory():
    rng = np.random.default_rng(10)
    item = rng.integers(0, 2**63, 300).astype(np.uint64)
    group = decontamination.SizeGroup([(1, item)])
    text = rng.integers(0, 2**63, 1_000_000).astype(np.uint64)
    text[::7] = item[0]
    text[700_001:700_301] = item
    tracemalloc.start()
    assert group.leaks(text, np.flatnonzero(np.isin(text, item)), 0.8) == [(1, 700_001, 1.0)]
    assert tracemalloc.get_traced_memory()[1] < 1 << 29
    tracemalloc.stop()


def test_windows_match_a_search_of_all_of_them():
    rng = np.random.default_rng(11)
    for size in (8, 16, 56):
        item = rng.integers(0, 2**63, size).astype(np.uint64)
        text = rng.integers(0, 2**63, 600).astype(np.uint64)
        for at in (20, 200, 400):
            text[at:at + size] = item
            text[at + rng.choice(size, at // 200 * size // 16 + 1, replace=False)] = 1
        same = [decontamination.weighted_similarity(text[i:i + size], item) for i in range(len(text) - size + 1)]
        got = decontamination.SizeGroup([(1, item)]).leaks(text, np.flatnonzero(np.isin(text, item)), 0.8)
        assert got == ([(1, int(np.argmax(same)), max(same))] if max(same) >= 0.8 else [])
