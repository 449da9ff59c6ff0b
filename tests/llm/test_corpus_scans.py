"""Personal data, secrets and language-model scores on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from sevcast.llm import language_model, personal_data, secrets

DOCS = "doc_id bigint, text string"
LOWER = {65 + k: 97 + k for k in range(26)}

# All addresses, numbers and keys below are made up for the tests.
PERSONAL = [
    ("a.b@c.example.com, x@@y.z q@r.st_u@v.wx", ["email:0:17", "email:26:32", "email:32:39"]),
    ("é 10.0.0.255 1.2.3.256 001.2.3.4.5.6.7.8", ["ip:2:12", "ip:23:32", "ip:33:40"]),
    ("pay 4111 1111 1111 1111 or 4111-1111-1111-1112", ["card:4:23"]),
    ("call +1 (555) 010-9999. or +12 34", ["phone:5:22"]),
    ("", []), (None, []), ("9" * 100_000, []), ("a" * 100_000, []), ("x@a" + ".b" * 20_000, ["email:0:40003"]),
]


def test_personal_patterns(spark):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(PERSONAL)], DOCS)
    got = {r.doc_id: r for r in personal_data.span_digest(personal_data.find_disclosures(docs)).collect()}
    assert {i: [x for x in r.spans.split(",") if x] for i, r in got.items()} == {i: s for i, (_, s) in enumerate(PERSONAL)}


def test_revealing_terms_are_found_and_common_ones_left(spark):
    rng = random.Random(1)
    filler = lambda n: " ".join(rng.choice("the of and to in is that for on with".split()) for _ in range(n))
    texts = [f"{filler(30)} Zorbalina {filler(2)} z@mail.example.com {filler(30)}" for _ in range(6)]
    texts += [filler(60) for _ in range(60)] + [f"{filler(5)} zorbalina {filler(5)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = {r.doc_id: r for r in personal_data.find_disclosures(docs).collect()}
    for i, text in enumerate(texts):
        words = {text[s.start:s.end] for s in got[i].revealing}
        assert words == ({"Zorbalina"} if i < 6 else set())
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert "Zorbalina" not in clean[0] and "[email]" in clean[0] and "@" not in clean[0] and clean[20] == texts[20]


def disclosures_by_hand(texts: list[str], entities: list[list[str]]) -> dict[int, set[str]]:
    """Terms of each text that reveal one of its entities, from plain sets of texts."""
    kinds = {t: i for i, t in reversed(list(enumerate(texts)))}
    words = [set(re.findall(r"[^\W\d_]+", t.lower())) for t in texts]
    found: dict[int, set[str]] = {i: set() for i in range(len(texts))}
    for e in {e for own in entities for e in own}:
        holders = [i for i, own in enumerate(entities) if e in own]
        chance = len(holders) / (len(texts) + 1)
        for term in {w for i in holders for w in words[i]} - set(re.findall(r"[^\W\d_]+", e.lower())):
            both = [i for i in holders if term in words[i]]
            others = len({kinds[texts[i]] for i in both}) - 1
            known = (len(both) / sum(term in w for w in words)
                     * (others + personal_data.PRIOR * chance) / (others + personal_data.PRIOR))
            if 1 - math.log(known) / math.log(chance) >= personal_data.GENERALISE_FROM:
                for i in both:
                    found[i].add(term)
    return found


def test_terms_are_judged_by_whole_documents(spark):
    rng = random.Random(5)
    filler = lambda n: " ".join(rng.choice("the of and to in is that for on with".split()) for _ in range(n))
    once = lambda i: "only" + "abcdefghij"[i % 10] + "abcdefghij"[i // 10]
    # The name stands far from the address, twice, in two texts only; one of them is copied.
    texts = [f"Zorbalina {filler(200)} {once(i)} {filler(100)} zorbalina, z@mail.example.com" for i in range(2)]
    texts += [texts[0]] + [f"{filler(50)} {once(i)} +1 (555) 010-99{i:02}" for i in range(3, 30)] + [filler(60) for _ in range(70)]
    entities = [["z@mail.example.com"]] * 3 + [[f"+1 (555) 010-99{i:02}"] for i in range(3, 30)] + [[]] * 70
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.revealing] for r in personal_data.find_disclosures(docs).collect()}
    assert {i: {w.lower() for w in own} for i, own in got.items()} == disclosures_by_hand(texts, entities)
    assert got[0] == got[1] == got[2] == ["Zorbalina", "zorbalina"] and not any(got[i] for i in range(3, 100))


def test_spans_of_very_many_matches(spark):
    text = "x 1.2.3.4 é" * 3000
    docs = spark.createDataFrame([(1, text)], DOCS)
    spans = docs.select(personal_data.personal_spans(docs["text"])).first()[0]
    assert [(s.start, s.end) for s in spans] == [m.span() for m in re.finditer(r"1\.2\.3\.4", text)]


def test_secret_patterns(spark):
    texts = ["API_KEY = 'abc.DEF-123' token: x password=token=ab", "AKIA" + "A1" * 8 + " AKIA123", "f" * 24 + "g" + "a" * 23, None, "",
             "secret" + " " * 50_000 + "=abcdef"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = {r.doc_id: r.spans for r in secrets.span_digest(secrets.find_secrets(docs)).collect()}
    assert got[0] == "assign:0:22,assign:33:50" and got[1] == "access:0:20" and got[2] == "hex:0:24"
    assert got[3] == got[4] == "" and got[5] == "assign:0:50013"


def test_random_tokens_are_found_and_ordinary_ones_left(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("etaoinshrdlu", weights=[12, 9, 8, 8, 7, 7, 6, 6, 6, 4, 4, 3], k=rng.randrange(3, 9)))
    ordinary = ["-".join([word() for _ in range(5)] + [str(rng.randrange(2000, 2030))]) for _ in range(200)]
    ordinary += ["abcdefghijklmnopqrstuvwxyz0123456789", "0a1b2c3d4e" * 5, "internationalisation"]
    keys = ["".join(rng.choices(secrets.BASE64[:62], k=44)) for _ in range(30)]
    keys = [k for k in keys if re.search("[0-9]", k)]
    # The letter shares of ordinary text come from its long words.
    compound = lambda: word() + word() + word() + word()
    docs = spark.createDataFrame([(i, f"see {t} here {compound()} and {compound()}") for i, t in enumerate(ordinary + keys)], DOCS)
    found = {r.doc_id for r in secrets.find_secrets(docs).where("size(random) > 0").collect()}
    assert not found & set(range(len(ordinary)))
    assert len(found) >= 0.9 * len(keys)


def test_short_and_letter_only_keys_are_found(spark):
    rng = random.Random(6)
    syllables = ["".join(rng.choices("bdfglmnprst", k=1) + rng.choices("aeiou", k=1) + rng.choices(["", "n", "r", "s"], k=1)) for _ in range(60)]
    compound = lambda: "".join(rng.choices(syllables, k=rng.randrange(5, 9)))
    ordinary = [compound() for _ in range(3000)] + [f"{compound()}-{rng.randrange(2000)}" for _ in range(100)]
    ordinary += [compound().upper() for _ in range(50)]
    short = ["".join(rng.choices(secrets.BASE64[:62], k=16)) for _ in range(40)]
    letters = ["".join(rng.choices(secrets.LETTERS, k=32)) for _ in range(40)]
    tokens = ordinary + short + letters
    docs = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(tokens)], DOCS)
    found = {tokens[r.doc_id] for r in secrets.find_secrets(docs).where("size(random) > 0").collect()}
    assert len(found & set(ordinary)) <= 0.05 * len(found)
    assert len(found & set(short)) >= 32 and len(found & set(letters)) >= 32


def test_scores_match_plain_counts(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["a", "B", "c", f"w{rng.randrange(50)}"]) for _ in range(rng.randrange(80))) for _ in range(70)]
    texts += [None, "", " \n", "never seen before", "x " * 5000, texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) + [None] for t in texts]
    training = [t for i, t in enumerate(tokens) if i % 3]
    alone = Counter(w for t in training for w in t)
    pairs = Counter(p for t in training for p in zip([None, *t], t))
    n, v, prior = sum(alone.values()), len(alone), language_model.PRIOR
    root = lambda w: (alone[w] + 1) / (n + v + 1)
    for block_bytes in (1 << 24, 500):
        got = {r.doc_id: r for r in language_model.score_texts(docs, docs["doc_id"] % 3 == 0, block_bytes).collect()}
        assert len(got) == len(texts)
        for i, own in enumerate(tokens):
            base = sum(math.log10(root(w)) for w in own)
            model = sum(math.log10((pairs[p] + prior * root(p[1])) / (alone[p[0]] + prior)) for p in zip([None, *own], own))
            r = got[i]
            assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 3 == 0, len(own), sum(alone[w] > 0 for w in own), n)
            assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isclose(r.score, model, rel_tol=1e-9)


def test_counts_beyond_32_bits_add_up():
    keys = np.array([3, 8], np.uint64)
    rows = pa.table({"bucket": [0, 0], "block": [0, 1], "kind": [0, 0], "keys": [keys.tobytes()] * 2,
                     "counts": [language_model.packed(np.array([2_500_000_000, 1]))] * 2})
    got = language_model.sum_bucket(rows).to_pylist()
    assert [language_model.unpacked(r["sums"], 2).tolist() for r in got] == [[5_000_000_000, 2]] * 2
    assert got[0]["tokens"] == 5_000_000_002


def test_no_documents_no_scores(spark):
    docs = spark.createDataFrame([], DOCS)
    assert language_model.score_texts(docs, docs["doc_id"] > 0).count() == 0
    assert personal_data.find_disclosures(docs).count() == secrets.find_secrets(docs).count() == 0
