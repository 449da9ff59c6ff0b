"""Remove passages that an earlier document holds already, word for word.

A window of words is a repeat if a document with a smaller id has the same words in a row. Windows are matched
through compressed full-text indexes, one per shard. Shards are dealt by content: the window's anchor (its word
group with the lowest hash) names the shard, so equal windows always meet, and a document is only streamed
through the shards that can hold its windows. Neighbouring windows mostly share their anchor and travel as one passage.

1. Blocks of documents ask which of their anchors occur in other documents too. Only passages around those go on.
2. Each block sends its different passages, each once with the lowest id of its documents, to the shards.
3. A shard indexes its different passages and answers, per window, the lowest id of all documents that hold it.
4. The blocks mark the windows whose answer is below their document's own id.

Passages that very many documents share are merged before every exchange.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevcast.llm.tokens import BLOCK_BYTES, Words, block_count, block_of_row, by_bucket, byte_table, mixed, packed, run_hashes, split_words, unpacked, word_hashes
from sevcast.llm.word_index import WordIndex

WORDS = byte_table(b" \t\n\x0b\x0c\r", lower=False)
# Words of an anchor: more make chance repeats rarer, and passages shorter.
ANCHOR = 6
# What a passage's packed columns hold: key, lowest id, number of words; different words; and all words by their place among those.
PASSAGES = (np.uint64, np.int64, np.int64, np.uint64, np.int32)
NO_ID = np.iinfo(np.int64).max
RESULT = "doc_id bigint, n_words bigint, repeats array<struct<start:int,end:int>>, kept string"


class Passages(NamedTuple):
    """Runs of neighbouring windows with one anchor, in the order of the text."""

    anchors: np.ndarray
    keys: np.ndarray  # equal for equal words
    starts: np.ndarray  # first word
    windows: np.ndarray  # number of windows
    doc: np.ndarray


def cut_passages(words: Words, hashes: np.ndarray, window: int) -> Passages:
    """All passages of several texts; ``hashes`` has one number per word."""
    n = len(hashes) - window + 1
    if n < 1:
        none = np.zeros(0, np.int64)
        return Passages(none.astype(np.uint64), none.astype(np.uint64), none, none, none)
    groups = hashes[:len(hashes) - ANCHOR + 1]
    for i in range(1, ANCHOR):
        groups = mixed(groups) + hashes[i:len(hashes) - ANCHOR + 1 + i]
    groups = mixed(groups)
    anchor = groups[:n].copy()
    for i in range(1, window - ANCHOR + 1):
        np.minimum(anchor, groups[i:n + i], out=anchor)
    doc = np.repeat(np.arange(len(words.counts)), words.counts)
    whole = doc[:n] == doc[window - 1:]
    changes = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (doc[1:n] != doc[:n - 1]) | ~whole[:-1]])
    starts = np.flatnonzero(changes & whole)
    ends = np.append(np.flatnonzero(changes | ~whole), n)
    ends = ends[np.searchsorted(ends, starts, side="right")]
    keys = run_hashes(hashes, starts, ends + window - 1)
    return Passages(anchor[starts], keys, starts, ends - starts, doc[starts])


def read_block(docs: pa.Table, window: int) -> tuple[Words, np.ndarray, Passages]:
    words = split_words(docs["text"].combine_chunks(), WORDS)
    hashes = word_hashes(words.known)[words.codes]
    return words, hashes, cut_passages(words, hashes, window)


def rows_of(rows: list[tuple], names: list[str]) -> pa.Table:
    """Rows of numbers, the last column binary."""
    columns = list(zip(*rows)) or [[]] * len(names)
    types = [pa.int32()] * (len(names) - 1) + [pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names)


def ask_anchors(buckets: int, window: int) -> Callable[[pa.Table], pa.Table]:
    """A block's different anchors by bucket, and whether several of its documents have them."""
    def ask(docs: pa.Table) -> pa.Table:
        found = read_block(docs, window)[2]
        order = np.lexsort((found.doc, found.anchors))
        anchors, starts = np.unique(found.anchors[order], return_index=True)
        ends = np.append(starts[1:], len(order)) - 1
        several = found.doc[order[starts]] != found.doc[order[ends]] if len(order) else np.zeros(0, bool)
        block = docs["block"][0].as_py()
        return rows_of([(bucket, block, packed(anchors[own], several[own]))
                        for bucket, own in by_bucket((anchors % np.uint64(buckets)).astype(np.int64))], ["bucket", "block", "anchors"])

    return ask


def shared_anchors(rows: pa.Table) -> pa.Table:
    """For each block, those of its anchors that occur in several documents."""
    own, several = zip(*(unpacked(r.as_py(), np.uint64, np.bool_) for r in rows["anchors"]))
    place = np.unique(np.concatenate(own), return_inverse=True)[1]
    documents = np.bincount(place, weights=1 + np.concatenate(several))
    parts = np.split(documents[place] > 1, np.cumsum([len(a) for a in own])[:-1])
    return rows_of([(block.as_py(), packed(a[shared]))
                    for block, a, shared in zip(rows["block"], own, parts) if shared.any()], ["block", "anchors"])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def doc_ids(docs: pa.Table) -> np.ndarray:
    return pc.fill_null(docs["doc_id"], NO_ID).to_numpy()


def send_passages(buckets: int, window: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A block's different passages around shared anchors, each with its words and the lowest id of its documents."""
    def send(docs: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(shared) or not len(docs):
            return rows_of([], ["bucket", "block", "passages"])
        words, hashes, found = read_block(docs, window)
        known = np.concatenate([unpacked(r.as_py(), np.uint64)[0] for r in shared["anchors"]])
        own = np.flatnonzero(np.isin(found.anchors, known))
        ids = doc_ids(docs)[found.doc[own]]
        own = own[np.lexsort((ids, found.keys[own]))]
        keys, first = np.unique(found.keys[own], return_index=True)
        own = own[first]
        rows = []
        for bucket, part in by_bucket((found.anchors[own] % np.uint64(buckets)).astype(np.int64)):
            sizes = found.windows[own[part]] + window - 1
            places = ranges(found.starts[own[part]], sizes)
            first, codes = np.unique(words.codes[places], return_index=True, return_inverse=True)[1:]
            rows.append((bucket, docs["block"][0].as_py(), packed(
                keys[part], doc_ids(docs)[found.doc[own[part]]], sizes, hashes[places[first]], codes.astype(np.int32))))
        return rows_of(rows, ["bucket", "block", "passages"])

    return send


def match_passages(window: int) -> Callable[[pa.Table], pa.Table]:
    """Index one shard and answer each block: for every window of its passages, the lowest id of all documents that hold it."""
    def match(rows: pa.Table) -> pa.Table:
        sent = [unpacked(r.as_py(), *PASSAGES) for r in rows["passages"]]
        all_keys, ids, sizes = (np.concatenate([s[i] for s in sent]) for i in range(3))
        known, codes = np.unique(np.concatenate([s[3][s[4]] for s in sent]), return_inverse=True)
        order = np.lexsort((ids, all_keys))
        keys, first = np.unique(all_keys[order], return_index=True)
        own = order[first]
        codes = codes[ranges((np.cumsum(sizes) - sizes)[own], sizes[own])]
        sizes = sizes[own]
        words = np.insert(codes + 1, np.cumsum(sizes), 0)
        holder = np.repeat(ids[own], sizes + 1)

        windows = sizes - window + 1
        starts = np.cumsum(sizes + 1) - sizes - 1
        ends = ranges(starts, windows) + window
        index = WordIndex(words, len(known) + 1, window)
        matched, low, high = index.match(words, ends, window)
        lowest = holder[ends - 1]
        # Equal windows share an interval, whose lowest id is found once.
        again = np.flatnonzero((matched == window) & (high - low > 1))
        starts, first, place = np.unique(low[again], return_index=True, return_inverse=True)
        if len(again):
            held = np.append(holder[index.order], NO_ID)
            lowest[again] = np.minimum.reduceat(held, np.stack([starts, high[again][first]], axis=1).ravel())[::2][place]
        before = np.cumsum(windows) - windows
        answers = []
        for block, (asked, *_) in zip(rows["block"], sent):
            place = np.searchsorted(keys, asked)
            answers.append((block.as_py(), packed(asked, windows[place], lowest[ranges(before[place], windows[place])])))
        return rows_of(answers, ["block", "answers"])

    return match


def mark_repeats(window: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def mark(docs: pa.Table, answers: pa.Table) -> pa.Table:
        words, _, found = read_block(docs, window)
        repeated = np.zeros(len(words.codes) + 1, np.int64)
        if len(answers):
            keys, windows, lowest = (np.concatenate(c) for c in zip(*(unpacked(r.as_py(), np.uint64, np.int64, np.int64) for r in answers["answers"])))
            order = np.argsort(keys)
            place = order[np.minimum(np.searchsorted(keys, found.keys, sorter=order), len(keys) - 1)]
            own = np.flatnonzero(keys[place] == found.keys)
            lowest = lowest[ranges((np.cumsum(windows) - windows)[place[own]], found.windows[own])]
            at = ranges(found.starts[own], found.windows[own])[lowest < np.repeat(doc_ids(docs)[found.doc[own]], found.windows[own])]
            # Each repeated window opens at its first word and closes after its last.
            repeated[at] += 1
            repeated[at + window] -= 1
        gone = np.cumsum(repeated[:-1]) > 0

        ends = np.cumsum(words.counts)
        edge = np.zeros(len(gone) + 1, bool)
        edge[ends - words.counts] = edge[ends] = True
        outside = np.concatenate([[True], ~gone, [True]])
        first = np.flatnonzero(gone & (outside[:-2] | edge[:-1]))
        last = np.flatnonzero(gone & (outside[2:] | edge[1:])) + 1
        spans = np.searchsorted(first, np.concatenate([[0], ends])).astype(np.int32)
        offset = np.repeat(ends - words.counts, np.diff(spans))
        repeats = pa.ListArray.from_arrays(spans, pa.StructArray.from_arrays(
            [pa.array((x - offset).astype(np.int32)) for x in (first, last)], ["start", "end"]))
        texts = words.known.take(pa.array(words.codes[~gone])).cast(pa.string())
        kept = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(~gone)])[np.concatenate([[0], ends])].astype(np.int32), texts)
        return pa.table([docs["doc_id"], pa.array(words.counts.astype(np.int64)), repeats, pc.binary_join(kept, " ")],
                        ["doc_id", "n_words", "repeats", "kept"])

    return mark


def remove_repeats(docs: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES // 2) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the words that stand in a window of a document with a smaller id.

    Columns: doc_id, n_words, repeats (runs of removed words: first word from 0, and the word after the last) and kept
    (the other words, joined by one space). Words are runs of non-blanks, unchanged. Windows are judged on the whole input.

    Null and empty texts have no words; texts under ``window`` words (at least ANCHOR) lose none. A null doc_id ranks after all
    others. Rows that share a doc_id don't count as repeats of each other. Other columns don't matter. Words are
    told apart by 64-bit hashes. ``docs`` should be read from a table (see block_of_row).
    """
    blocks = block_count(docs, block_bytes)
    dealt = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", block_of_row(blocks).alias("block")).groupBy("block")
    # Anchors take about a quarter of the space of their texts.
    asked = dealt.applyInArrow(ask_anchors(-(-blocks // 4), window), "bucket int, block int, anchors binary")
    shared = asked.groupBy("bucket").applyInArrow(shared_anchors, "block int, anchors binary")
    sent = dealt.cogroup(shared.groupBy("block")).applyInArrow(send_passages(blocks, window), "bucket int, block int, passages binary")
    answers = sent.groupBy("bucket").applyInArrow(match_passages(window), "block int, answers binary")
    return dealt.cogroup(answers.groupBy("block")).applyInArrow(mark_repeats(window), RESULT)
