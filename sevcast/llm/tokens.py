"""Vectorised words of whole texts, and arrays packed into single values for exchanges between tasks.

Texts are read as UTF-8 bytes. A 256-entry table says what each byte is: a blank, a break between pieces, or
part of a word, then possibly changed (A-Z to a-z). Bytes of characters beyond ASCII always belong to words.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK, BREAK = 0x20, 0x0A
# Text that one task handles at once; its words and their indexes take about ten times as much memory.
BLOCK_BYTES = 1 << 24


class Words(NamedTuple):
    """All words of several texts, one after another."""

    codes: np.ndarray  # place of each word in ``known``
    known: pa.Array  # the distinct words
    counts: np.ndarray  # number of words of each text
    pieces: np.ndarray  # number of the piece that each word stands in; no two texts share a piece


def byte_table(blanks: Iterable[int], breaks: Iterable[int] = (), lower: bool = True) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[ord("A"):ord("Z") + 1] += 32
    table[list(blanks)], table[list(breaks)] = BLANK, BREAK
    return table


def split_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Words of an Arrow column of strings; null texts have none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets, data = offsets - offsets[0], table[data]
    inside = (data != BLANK) & (data != BREAK)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    outside = np.concatenate([[True], ~inside, [True]])
    starts = np.flatnonzero(inside & (outside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (outside[2:] | edge[1:])) + 1
    # Words and the gaps between them alternate in one column; every second value is a word.
    bounds = np.stack([starts, ends], axis=1).ravel()
    spans = pa.LargeStringArray.from_buffers(max(len(bounds) - 1, 0), pa.py_buffer(np.append(bounds, 0) if not len(bounds) else bounds),
                                             pa.py_buffer(data))
    coded = spans.take(pa.array(np.arange(0, len(bounds), 2))).dictionary_encode()
    counts = np.diff(np.searchsorted(starts, offsets))
    pieces = np.searchsorted(np.flatnonzero(data == BREAK), starts) + np.repeat(np.arange(len(texts)), counts)
    return Words(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary, counts, pieces)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit sums over all bits."""
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ hashes >> np.uint64(32)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit number for each run of ``values``, the same for equal runs wherever they stand."""
    # Terms of a polynomial are summed up once; a run is the difference of two sums, divided by the power at its start.
    base = 0x9E3779B97F4A7C15
    power, inverse = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(values), b, np.uint64)])) for b in (base, pow(base, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * power[:-1], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(known: pa.Array) -> np.ndarray:
    """A 64-bit number per word, the same in every task."""
    if not len(known):
        return np.zeros(0, np.uint64)
    offsets = np.frombuffer(known.buffers()[1], np.int64)[known.offset:known.offset + len(known) + 1]
    return run_hashes(np.frombuffer(known.buffers()[2], np.uint8)[:offsets[-1]].astype(np.uint64), offsets[:-1], offsets[1:])


def packed(*columns: np.ndarray) -> bytes:
    """Several arrays as one compressed value."""
    raw = np.array([c.nbytes for c in columns], np.int64).tobytes() + b"".join(c.tobytes() for c in columns)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpacked(data: bytes, *types: type) -> list[np.ndarray]:
    """The arrays of ``packed``, whose types the reader has to know."""
    raw = pa.decompress(data[8:], decompressed_size=int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    ends = 8 * len(types) + np.cumsum(np.frombuffer(raw, np.int64, len(types)))
    starts = [8 * len(types), *ends[:-1]]
    return [np.frombuffer(raw[a:b], t) for a, b, t in zip(starts, ends, types)]


def by_bucket(buckets: np.ndarray) -> Iterable[tuple[int, np.ndarray]]:
    """Each number that occurs in ``buckets``, with the places where it does in ascending order."""
    order = np.argsort(buckets, kind="stable")
    present, starts = np.unique(buckets[order], return_index=True)
    return zip(present.tolist(), np.split(order, starts[1:])) if len(order) else ()


def block_count(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return ceil((size + 1) / block_bytes)


def block_of_row(blocks: int) -> Column:
    """Deals rows evenly by their place in the input, so that repeated rows spread too.

    A task that is run again must see its rows in the same order: true for tables and checkpoints.
    """
    return F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).cast("int")
