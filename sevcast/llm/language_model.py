"""Score texts with a bigram language model kept as a weighted backoff automaton.

The automaton has a state per known word and a root. From the state of word u, an arc for word w carries
log P(w | u) if the pair was seen in training; otherwise a failure arc, weighing what u leaves to unseen
followers, leads to the root, whose arc for w carries the smoothed probability of w alone. Every arc
for w ends in the state of w, so one pass from left to right carries the state and adds up weights.

No task holds the whole automaton. Texts are scored in blocks, and each block asks for the arcs that its own texts
can take: the distinct words and pairs of a block go to the tasks that sum their training counts over all
blocks, and the sums come back in the same order.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sevcast.llm.text import hashed_words

# Text scored together; a block's words and pairs take about ten times as much memory.
BLOCK_BYTES = 1 << 24
# Training occurrences that the unigram model counts for in every state.
PRIOR = 200.0
# Stands for the end of a text, and for the state before its first word.
END = np.uint64(1)
COUNTS = "bucket int, block int, kind int, keys binary, counts binary"
SUMS = "bucket int, block int, kind int, sums binary, tokens bigint, types bigint"
SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def tokens_of(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each closed by END, and the number of tokens of each text."""
    words, counts = hashed_words(pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string()))
    return np.insert(words, np.cumsum(counts), END), counts + 1


def arc_keys(tokens: np.ndarray) -> list[np.ndarray]:
    """Keys of the root's arc and of the previous word's arc for every token."""
    state = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    pair = (state ^ state >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + tokens
    return [tokens, (pair ^ pair >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)]


def by_bucket(keys: np.ndarray, buckets: int) -> list[np.ndarray]:
    """Positions of the (distinct, sorted) keys of each bucket."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    return np.split(np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket, minlength=buckets))[:-1])


def packed(values: np.ndarray) -> bytes:
    return pa.compress(values.astype(np.uint64).tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, decompressed_size=8 * n, codec="zstd", asbytes=True), np.uint64)


def count_block(buckets: int) -> Callable[[pa.Table], pa.Table]:
    """Training counts of the distinct words and pairs of one block, a row per bucket and kind."""
    def count(docs: pa.Table) -> pa.Table:
        tokens, sizes = tokens_of(docs["text"])
        training = np.repeat(~docs["held_out"].to_numpy(), sizes)
        rows = []
        for kind, keys in enumerate(arc_keys(tokens)):
            known, at = np.unique(keys, return_inverse=True)
            counts = np.bincount(at, weights=training, minlength=len(known))
            rows += [(b, docs["block"][0].as_py(), kind, known[own].tobytes(), packed(counts[own]))
                     for b, own in enumerate(by_bucket(known, buckets))]
        names = ("bucket", "block", "kind", "keys", "counts")
        types = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
        return pa.table([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    return count


def sum_bucket(rows: pa.Table) -> pa.Table:
    """Add up the counts of one bucket and answer each block in the order of its keys."""
    keys = [np.frombuffer(k.as_py(), np.uint64) for k in rows["keys"]]
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([unpacked(c.as_py(), len(k)) for k, c in zip(keys, rows["counts"])])
    sums = np.bincount(at, weights=counts, minlength=len(known))
    word = rows["kind"][0].as_py() == 0
    tokens, types = (int(sums.sum()), int((sums > 0).sum())) if word else (0, 0)
    answers = [packed(sums[own]) for own in np.split(at, np.cumsum([len(k) for k in keys])[:-1])]
    n = len(answers)
    return pa.table([rows["bucket"], rows["block"], rows["kind"], pa.array(answers, pa.binary()),
                     pa.array([tokens] * n, pa.int64()), pa.array([types] * n, pa.int64())],
                    ["bucket", "block", "kind", "sums", "tokens", "types"])


def score_block(buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(docs: pa.Table, sums: pa.Table) -> pa.Table:
        tokens, sizes = tokens_of(docs["text"])
        answers = {(r["kind"], r["bucket"]): r for r in sums.to_pylist()}
        n_tokens, n_types = (sum(r[c] for r in answers.values()) for c in ("tokens", "types"))
        found = []
        for kind, keys in enumerate(arc_keys(tokens)):
            known, at = np.unique(keys, return_inverse=True)
            counts = np.zeros(len(known))
            for b, own in enumerate(by_bucket(known, buckets)):
                counts[own] = unpacked(answers[kind, b]["sums"], len(own))
            found.append(counts[at])
        alone, pair = found
        root = (alone + 1) / (n_tokens + n_types + 1)
        # A text's first state is the end of another one: as frequent as the end of a text.
        before = np.concatenate([[alone[sizes[0] - 1]], alone[:-1]])
        failure = PRIOR / (before + PRIOR)
        taken = pair / (before + PRIOR) + failure * root
        starts = np.cumsum(sizes) - sizes
        total = lambda x: np.add.reduceat(x, starts)
        return pa.table([docs["doc_id"], docs["held_out"], pa.array(sizes.astype(np.int64)), pa.array(total((alone > 0).astype(np.int64))),
                         pa.array(np.full(len(sizes), n_tokens, np.int64)), pa.array(total(np.log10(root))), pa.array(total(np.log10(taken)))],
                        ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return score


def score_texts(docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) with a model trained on the rows that are not ``held_out``.

    Words are lower-cased (A-Z) runs of non-blanks; the end of a text counts as a token, so null and empty texts
    have one. Returns the columns of ``SCORES``: ``base_score`` is the root's (unigram) log10 probability of
    the text, ``score`` the automaton's. Repeated rows count and are scored each. A null ``held_out`` is training.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = ceil((size + 1) / block_bytes)
    # Repeated ids spread by their text.
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    dealt = docs.select(block.alias("block"), F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = dealt.groupBy("block").applyInArrow(count_block(blocks), COUNTS)
    sums = counts.groupBy("bucket", "kind").applyInArrow(sum_bucket, SUMS)
    return dealt.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(score_block(blocks), SCORES)
