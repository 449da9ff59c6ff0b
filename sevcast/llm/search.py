"""Ranked lexical search: the best documents for each query text, by exact integer scores.

Documents are dealt into blocks. In each block, the documents that hold any term of a query are grouped by the
mask of the terms they hold. A mask's highest possible score follows from its terms alone, so whole groups are
evaluated from the highest bound down, until no group left can reach the best documents found. Blocks
return their best documents, of which the best overall are taken.

Queries are dealt into blocks as well, and each pair of blocks meets in one task: neither the driver nor any task
holds all queries or all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sevcast.llm.text import lower_ascii, whole_text
from sevcast.llm.tokens import BLOCK_BYTES, Words, block_count, block_of_row, byte_table, split_words

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TERMS = byte_table([b for b in range(128) if not chr(b).isalnum()])
# Query text that one task holds at once.
QUERY_BYTES = 1 << 22
STATISTICS = "query_block int, term string, df bigint, words bigint"
FOUND = "query_block int, query int, item_id bigint, doc_id bigint, score bigint"


def postings(words: Words, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term, document and number of occurrences for every term of ``vocabulary`` in every document, by term."""
    place = pc.fill_null(pc.index_in(words.known, vocabulary.cast(words.known.type)), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    term = place[words.codes] if len(words.codes) else words.codes
    doc = np.repeat(np.arange(len(words.counts)), words.counts)[term >= 0]
    pairs, tf = np.unique(term[term >= 0] * len(words.counts) + doc, return_counts=True)
    return pairs // max(len(words.counts), 1), pairs % max(len(words.counts), 1), tf


def count_terms(docs: pa.Table, asked: pa.Table) -> pa.Table:
    """How many documents of a block hold each query term. The null term counts documents with any term, and all their words."""
    if not len(docs) or not len(asked):
        return pa.table([pa.array([], t) for t in (pa.int32(), pa.string(), pa.int64(), pa.int64())], ["query_block", "term", "df", "words"])
    words = split_words(docs["text"].combine_chunks(), TERMS)
    vocabulary = pa.array(sorted({t for query in asked["queries"][0].as_py() for t in query["terms"]}), pa.string())
    held = np.bincount(postings(words, vocabulary)[0], minlength=len(vocabulary))
    totals = np.zeros(len(held) + 1, np.int64)
    totals[-1] = len(words.codes)
    return pa.table({"query_block": pa.array([asked["query_block"][0].as_py()] * len(totals), pa.int32()),
                     "term": pa.concat_arrays([vocabulary, pa.nulls(1, pa.string())]),
                     "df": pa.array(np.append(held, np.count_nonzero(words.counts)).astype(np.int64)), "words": pa.array(totals)})


def best_documents(parts: np.ndarray, weights: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the ``top`` documents, ties to the lowest id.

    ``parts`` has a row per document and a column per query term: what one unit of the term's weight adds, 0 if the document lacks the term.
    """
    bits = np.packbits(parts > 0, axis=1)
    mask = np.zeros(len(parts), np.int64)
    for column in bits.T:
        mask = np.unique(mask * 256 + column, return_inverse=True)[1]
    _, member, size = np.unique(mask, return_index=True, return_counts=True)
    bounds = (parts[member] > 0) @ (weights * parts.max(axis=0))
    # Masks by falling bound, and the documents in the order of their masks.
    falling = np.argsort(-bounds, kind="stable")
    order = np.argsort(np.argsort(falling)[mask], kind="stable")
    ends, bounds = np.cumsum(size[falling]), bounds[falling]
    rows, scores, group = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    while group < len(ends) and (len(rows) < top or bounds[group] >= scores[-1]):
        start = ends[group - 1] if group else 0
        group = max(group + 1, int(np.searchsorted(ends, 2 * start + 8 * top)))
        more = order[start:ends[min(group, len(ends)) - 1]]
        rows, scores = np.append(rows, more), np.append(scores, parts[more] @ weights)
        best = np.lexsort((ids[rows], -scores))[:top]
        rows, scores = rows[best], scores[best]
    return rows[scores > 0], scores[scores > 0]


def search_block(top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best documents of one block for each query of one query block."""
    def search(docs: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(docs) and len(asked):
            found = list(answers(docs, asked.to_pylist()[0]))
        types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        columns = zip(*found) if found else [[]] * len(types)
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["query_block", "query", "item_id", "doc_id", "score"])

    def answers(docs: pa.Table, asked: dict) -> Iterator[tuple]:
        df = {c["term"]: (c["df"], c["words"]) for c in asked["counts"]}
        n_docs, n_words = df.pop(None)
        known = sorted(t for t, (n, _) in df.items() if n)
        place = {t: i for i, t in enumerate(known)}
        weight = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * df[t][0] + 1))) for t in known], np.int64)
        words = split_words(docs["text"].combine_chunks(), TERMS)
        term, doc, tf = postings(words, pa.array(known, pa.string()))
        # Python's integers, as the product may pass 64 bits.
        length = np.array([10 + 90 * n * n_docs // max(n_words, 1) for n in words.counts.tolist()], dtype=np.int64)
        part = 1_000_000_000 * tf // (1000 * tf + 8 * length[doc])
        bounds = np.searchsorted(term, np.arange(len(known) + 1))
        # A missing id ranks after all others.
        doc_ids = docs["doc_id"].to_pylist()
        ids = np.array([np.iinfo(np.int64).max if i is None else i for i in doc_ids])
        for number, query in enumerate(asked["queries"]):
            own = [place[t] for t in query["terms"] if t in place]
            held = [slice(bounds[t], bounds[t + 1]) for t in own]
            holders, row = np.unique(np.concatenate([np.zeros(0, np.int64), *(doc[s] for s in held)]), return_inverse=True)
            if not len(holders):
                continue
            parts = np.zeros((len(holders), len(own)), np.int64)
            parts[row, np.repeat(np.arange(len(own)), [s.stop - s.start for s in held])] = np.concatenate([part[s] for s in held])
            for at, score in zip(*best_documents(parts, weight[own], ids[holders], top)):
                yield asked["query_block"], number, query["item_id"], doc_ids[holders[at]], int(score)

    return search


def distinct_terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(lower_ascii(whole_text(text)), F.lit(TERM), F.lit(0)))


def search_documents(docs: DataFrame, items: DataFrame, top: int = 10, block_bytes: int = BLOCK_BYTES, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text), with rank and score.

    Terms are lower-cased (A-Z) runs of letters, digits and characters beyond ASCII. A term weighs floor(1000 ln((2 N + 2) / (2 df + 1))),
    for df of N documents with terms. A document with n of all L terms adds weight * ((10^9 tf) div (1000 tf + 8 m))
    for each different term of the item that it holds tf times, where m = 10 + (90 n N) div L. Equal scores rank by doc_id.

    Null and empty texts have no terms and are never found; items without terms, or without a match, have no rows.
    Repeated rows of ``docs`` are ranked each; equal rows of ``items`` count once, and rows that share an id but not
    the text are ranked each on its own. Other columns don't matter. ``docs`` should be read from a table (see block_of_row).
    """
    blocks, query_blocks = block_count(docs, block_bytes), block_count(items, query_bytes)
    pair = ["query_block", "block"]
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    dealt = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", block_of_row(blocks).alias("block"),
                        every(query_blocks, "query_block")).groupBy(*pair)
    # Sorted, so that a query keeps its number when a task is run again.
    queries = (items.select(F.col("item_id").cast("bigint").alias("item_id"), whole_text(F.col("text")).alias("text")).distinct()
               .select(F.pmod(F.xxhash64("item_id", "text"), F.lit(query_blocks)).cast("int").alias("query_block"),
                       F.struct("item_id", distinct_terms(F.col("text")).alias("terms")).alias("query"))
               .groupBy("query_block").agg(F.array_sort(F.collect_list("query")).alias("queries")))
    counts = (dealt.cogroup(queries.select("*", every(blocks, "block")).groupBy(*pair)).applyInArrow(count_terms, STATISTICS)
              .groupBy("query_block", "term").agg(F.sum("df").alias("df"), F.sum("words").alias("words"))
              .groupBy("query_block").agg(F.collect_list(F.struct("term", "df", "words")).alias("counts")))
    asked = queries.join(counts, "query_block").select("*", every(blocks, "block"))
    found = dealt.cogroup(asked.groupBy(*pair)).applyInArrow(search_block(top), FOUND)
    place = F.row_number().over(Window.partitionBy("query_block", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", place).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
