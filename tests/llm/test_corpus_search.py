"""Phrases, ranked search and repeated passages against plain Python on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pytest

from sevcast.llm import phrases, repeated_passages, search
from sevcast.llm.word_index import WordIndex

DOCS = "doc_id bigint, text string, lang string, rank string"  # the last name clashes with a result column
ODD_TEXTS = [None, "", " \t\n", "one", ". , ;", "a b", "A\x0bb\x00c É é", "the the the the the the the", "no-break space", "x" * 50_000]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_rows(seed: int, n: int = 120) -> list[tuple]:
    """Texts with shared passages, repeated rows and ids, missing ids and languages, and very long rows."""
    rng = random.Random(seed)
    word = lambda: f"W{int(rng.paretovariate(0.8)) % 300}"
    passages = [" ".join(word() for _ in range(rng.randrange(10, 60))) for _ in range(12)]
    text = lambda: "".join(rng.choice(passages) + rng.choice([" ", ". ", "\n"]) if rng.random() < 0.4 else word() + rng.choice(["", ",", "\t"]) + " "
                           for _ in range(rng.randrange(60)))
    rows = [(rng.randrange(-5, 4 * n), text(), rng.choice(["en", "de", None]), "x") for _ in range(n)]
    rows += [(1000 + i, t, "en", None) for i, t in enumerate(ODD_TEXTS)]
    return rows + rows[:5] + [(None, rows[3][1], "en", "x"), (None, rows[3][1], "en", "x"), (7, " ".join(passages * 60), "en", "x")]


def expected_phrases(rows, least, absorbed_percent, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", lower(text)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(" ".join(words[i:i + m]) for m in (1, 2, 3) for i in range(len(words) - m + 1))
    out = []
    for lang, n in counts.items():
        frequent = {p: a for p, a in n.items() if " " in p and a >= least}
        absorbed = {q for p, a in frequent.items() if p.count(" ") == 2 for q in (p.rsplit(" ", 1)[0], p.split(" ", 1)[1])
                    if 100 * a >= absorbed_percent * n[q]}
        scored = []
        for p, a in frequent.items():
            w = p.split(" ")
            parts = [(n[" ".join(w[:k])], n[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, left, right = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            if p not in absorbed:
                scored.append((-score, -a, p.encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("shard_bytes", [2_000, 1 << 24])
def test_phrases_match_plain_counts(spark, shard_bytes):
    rows = made_up_rows(1)
    docs = spark.createDataFrame(rows, DOCS)
    got = phrases.mine_phrases(docs, least=4, top=80, shard_bytes=shard_bytes).collect()
    assert sorted(map(tuple, got)) == expected_phrases(rows, 4, 50, 80)
    assert phrases.mine_phrases(docs.limit(0)).collect() == []


def test_phrase_scores_beyond_64_bits(spark):
    # a * a * 10^6 passes 64 bits from about three million occurrences on.
    text = "b " * 3_100_000
    got = phrases.mine_phrases(spark.createDataFrame([(1, text, "en", "")], DOCS), most_words=2).collect()
    a, n = 3_099_999, 3_100_000
    assert [tuple(r) for r in got] == [("en", 1, "b b", a, n, n, n, 10**6 * a * a // n**2)]


def expected_ranks(rows, items, top=10):
    terms = lambda text: re.findall(search.TERM, lower(text))
    docs = [(i, Counter(t)) for i, t in ((i, terms(text)) for i, text, *_ in rows) if t]
    n_docs, n_terms = len(docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for i, c in docs:
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_bytes, query_bytes", [(3_000, 200), (1 << 24, 1 << 22)])
def test_search_matches_plain_scores(spark, block_bytes, query_bytes):
    rng, rows = random.Random(2), made_up_rows(2)
    items = [(i, " ".join(f"w{rng.randrange(1, 90)}" for _ in range(rng.randrange(1, 120)))) for i in range(25)]
    items += [(30, None), (31, "..."), (32, "nowhere"), (3, "É W1"), (None, "w1 w2"), items[0]]
    docs = spark.createDataFrame(rows, DOCS)
    got = search.search_documents(docs, spark.createDataFrame(items, "item_id bigint, text string"), block_bytes=block_bytes, query_bytes=query_bytes)
    assert sorted(map(tuple, got.collect()), key=str) == expected_ranks(rows, items)
    assert search.search_documents(docs.limit(0), spark.createDataFrame(items, "item_id bigint, text string")).collect() == []
    assert search.search_documents(docs, spark.createDataFrame([], "item_id bigint, text string")).collect() == []


def test_search_stops_only_when_safe():
    rng = np.random.default_rng(3)
    for terms in (1, 9, 70):
        parts = rng.integers(0, 1000, (500, terms)) * (rng.random((500, terms)) < 0.2)
        weights, ids = rng.integers(0, 50, terms), rng.permutation(500)
        scores = parts @ weights
        best = np.lexsort((ids, -scores))[:10]
        rows, found = search.best_documents(parts, weights, ids, 10)
        assert rows.tolist() == best[scores[best] > 0].tolist() and found.tolist() == scores[rows].tolist()


def test_word_index_finds_all_occurrences():
    rng = np.random.default_rng(4)
    words = np.append(rng.integers(0, 6, 3000), 0)
    index = WordIndex(words, 6, 5)
    ends = np.array([e for e in range(5, len(words)) if (words[e - 5:e] > 0).all()])
    matched, low, high = index.match(words, ends, 5)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    places = defaultdict(set)
    for i, w in enumerate(windows):
        places[w].add(i)
    for end, m, a, b in zip(ends, matched, low, high):
        same = places[tuple(words[end - 5:end])]
        if m == 5:
            assert set(index.order[a:b].tolist()) == same
        else:
            assert len(same) == 1 == b - a


@pytest.mark.parametrize("block_bytes, window", [(2_000, 13), (1 << 24, 13), (5_000, 7)])
def test_repeated_passages_match_plain_windows(spark, block_bytes, window):
    rows = made_up_rows(5)
    last = float("inf")
    split = [(last if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in rows]
    lowest = {}
    for i, words in split:
        for k in range(len(words) - window + 1):
            w = tuple(words[k:k + window])
            lowest[w] = min(lowest.get(w, last), i)
    expected = []
    for (i, words), (doc_id, *_) in zip(split, rows):
        gone = set()
        for k in range(len(words) - window + 1):
            if lowest[tuple(words[k:k + window])] < i:
                gone.update(range(k, k + window))
        expected.append((doc_id, len(words), sorted(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    docs = spark.createDataFrame(rows, DOCS)
    got = [(r.doc_id, r.n_words, [k for s in r.repeats for k in range(s.start, s.end)], r.kept)
           for r in repeated_passages.remove_repeats(docs, window, block_bytes).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert any(gone for _, _, gone, _ in expected)
    assert repeated_passages.remove_repeats(docs.limit(0)).collect() == []
