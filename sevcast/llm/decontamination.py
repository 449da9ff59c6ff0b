"""Benchmark decontamination: find benchmark items whose text turns up inside documents.

Every item is compared with document windows of its own size. A window's five-word shingles give a
SimHash fingerprint; fingerprints within ``RADIUS`` bits of an item's agree with it in all but a few bits of at
least one of eight byte blocks, so looking up each byte finds all of them. Candidates are then checked
exactly: the similarity is the sum of the smaller over the sum of the larger shingle counts. Windows
without any shingle of an item have similarity 0 and are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sevcast.llm.text import hashed_words, text_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Windows at the lowest similarity differ from their item in 10 of 64 bits on average, 3 more or less.
RADIUS = 20
# Benchmarks are looked up in blocks of about this much text, each small enough for every task.
BLOCK_BYTES = 1 << 22
MARKS = 22
WINDOWS_AT_ONCE = 1 << 16
LEAKS = "array<struct<item_id: bigint, first_word: int, similarity: double>>"


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` neighbouring word hashes."""
    mixed = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - width + 1 + k]
    mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(31)


def window_fingerprints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash, as 8 bytes each, of the ``size`` shingles from each start."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.zeros((len(hashes) + 1, 64), dtype=np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    return np.packbits((sums[starts + size] - sums[starts]) * 2 > size, axis=1, bitorder="little")


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = (np.bincount(part, minlength=len(values)) for part in (at[:len(a)], at[len(a):]))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class SizeGroup:
    """Items with the same number of shingles, indexed by the bytes of their fingerprints."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        self.size = len(items[0][1])
        self.fingerprints = np.concatenate([window_fingerprints(x, np.array([0]), self.size) for _, x in items])
        # near[block, byte, item]: whether the item's byte is close enough for a pair within the radius.
        distance = np.bitwise_count(np.arange(256, dtype=np.uint8)[None, :, None] ^ self.fingerprints.T[:, None, :])
        self.near = distance <= RADIUS // 8

    def leaks(self, hashes: np.ndarray, hits: np.ndarray, least: float) -> list[tuple[int, int, float]]:
        """Best window per item among those that hold a shingle at one of the positions ``hits``."""
        size = min(self.size, len(hashes))
        # Each hit lies in up to ``size`` windows; their first and last starts mark where such a range opens and closes.
        last = len(hashes) - size
        opened = np.bincount(np.clip(hits - size + 1, 0, last), minlength=last + 2)
        closed = np.bincount(np.clip(hits, 0, last) + 1, minlength=last + 2)
        starts = np.flatnonzero(np.cumsum(opened - closed) > 0)
        best: dict[int, tuple[float, int]] = {}
        ends = np.flatnonzero(np.diff(starts) > size) + 1
        # Long runs are cut, which bounds the memory for fingerprints and their comparison.
        most = max(size, WINDOWS_AT_ONCE // max(1, len(self.items) // 64))
        for run in (part[i:i + most] for part in np.split(starts, ends) for i in range(0, len(part), most)):
            low = run[0]
            found = window_fingerprints(hashes[low:run[-1] + size], run - low, size)
            maybe = np.logical_or.reduce([self.near[b, found[:, b]] for b in range(8)])
            window, item = np.nonzero(maybe)
            close = np.bitwise_count(found[window] ^ self.fingerprints[item]).sum(axis=1) <= RADIUS
            for w, i in zip(run[window[close]], item[close]):
                if best.get(i, (0.0, 0))[0] < 1:
                    same = weighted_similarity(hashes[w:w + size], self.items[i][1])
                    if same >= least and same > best.get(i, (0.0, 0))[0]:
                        best[i] = (same, int(w))
        return [(self.items[i][0], at, same) for i, (same, at) in best.items()]


class ItemIndex:
    """One block of benchmark items, by shingle width and size."""

    def __init__(self, ids: list[int], texts: list[str]):
        words, counts = hashed_words(pa.array(texts, pa.string()))
        sizes: dict[int, dict[int, list]] = {}
        for item, own in zip(ids, np.split(words, np.cumsum(counts)[:-1])):
            if len(own):
                width = min(SHINGLE_WORDS, len(own))
                found = shingles(own, width)
                sizes.setdefault(width, {}).setdefault(len(found), []).append((item, found))
        self.widths = {}
        for width, groups in sizes.items():
            own = [(np.unique(np.concatenate([x for _, x in items])), SizeGroup(items)) for items in groups.values()]
            marks = np.zeros(1 << MARKS, dtype=bool)
            for known, _ in own:
                marks[known >> np.uint64(64 - MARKS)] = True
            self.widths[width] = marks, own

    def leaks(self, words: np.ndarray, counts: np.ndarray, least: float) -> list[list[tuple[int, int, float]]]:
        """Leaks of each text, given the hashed words of all texts and their counts."""
        found: list[list] = [[] for _ in counts]
        ends = np.cumsum(counts)
        for width, (marks, groups) in self.widths.items():
            hashes = shingles(words, width)
            marked = np.flatnonzero(marks[hashes >> np.uint64(64 - MARKS)])
            text = np.searchsorted(ends, marked, side="right")
            whole = marked + width <= ends[text]
            marked, text = marked[whole], text[whole]
            for known, group in groups:
                at = np.minimum(np.searchsorted(known, hashes[marked]), len(known) - 1)
                hit = known[at] == hashes[marked]
                hits, owners = marked[hit], text[hit]
                for t in np.unique(owners):
                    start = ends[t] - counts[t]
                    found[t] += group.leaks(hashes[start:ends[t] - width + 1], hits[owners == t] - start, least)
        return [sorted(x) for x in found]


def leak_finder(ids: list[int], texts: list[str], least: float):
    @F.arrow_udf(LEAKS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(ids, texts)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("similarity", pa.float64())]))
        for batch in batches:
            leaks: list = []
            for part in text_slices(batch):
                leaks += index.leaks(*hashed_words(part), least)
            yield pa.array([[dict(zip(("item_id", "first_word", "similarity"), x)) for x in own] for own in leaks], kind)

    return find


def benchmark_leaks(text: Column, benchmark: DataFrame, similarity: float = SIMILARITY) -> Column:
    """Array of the items of ``benchmark`` (item_id, text) that ``text`` contains, with the best window's place.

    Items without words match nothing, and neither do null or empty texts; items under five words are
    compared as one shingle. Repeated items are reported once. A text shorter than an item is
    compared whole.
    """
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES)
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        found.append(leak_finder([r.item_id for r in rows], [r.text for r in rows], similarity)(text))
    return F.concat(*found) if found else F.array().cast(LEAKS)
