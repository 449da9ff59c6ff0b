"""Near-duplicate documents by SimHash fingerprints, linked through Golay-code keys.

A fingerprint is cut into four 16-bit segments. If two fingerprints differ in at most 3 bits, then some
segment agrees exactly while the next one (cyclically) differs in at most one bit: otherwise every
agreeing segment would be followed by one with two or more differing bits, which needs more than 3 in
total. So each fingerprint gets, per segment, keys made of its exact bits and of the Golay
codewords near the next segment; linked fingerprints share a key, and each key's few fingerprints are
compared bit by bit. Equal fingerprints are merged first, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sevcast.llm.components import connected_components
from sevcast.llm.golay import nearby_codewords
from sevcast.llm.text import WORDS_AT_ONCE, let, lower_ascii, whole_text, words

SHINGLE_WORDS = 3
MAX_BITS = 3
BITS_AT_ONCE = WORDS_AT_ONCE >> 3


def shingle_hashes(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """XXH64 (seed 42) of every run of ``width`` lower-cased words joined by spaces, repeats included.

    A shorter text gives one hash of all its words, a text without words none.
    """
    def hashes(ws: Column) -> Column:
        last = F.greatest(F.size(ws) - width, F.lit(0))
        return F.when(F.size(ws) == 0, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.concat_ws(" ", *[F.get(ws, i + k) for k in range(width)]))))

    return let(words(lower_ascii(whole_text(text))), hashes)


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per row, the 64 bits that are set in over half of its ``counts`` hashes (0 without hashes)."""
    ends = np.cumsum(counts)
    ones = np.zeros((len(counts), 64), dtype=np.int64)
    for start in range(0, len(hashes), BITS_AT_ONCE):
        part = hashes[start:start + BITS_AT_ONCE]
        first, last = np.searchsorted(ends, [start, start + len(part) - 1], side="right")
        rows = np.arange(first, last + 1)
        rows = rows[counts[rows] > 0]
        begins = np.maximum(ends[rows] - counts[rows] - start, 0)
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones[rows] += np.add.reduceat(bits, begins, axis=0, dtype=np.int64)
    return np.packbits(ones * 2 > counts[:, None], axis=1, bitorder="little").view(np.int64)[:, 0]


def fingerprinted_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the shingle hashes, by their SimHash fingerprint."""
    for batch in batches:
        hashes = batch.column(batch.num_columns - 1)
        counts = pc.fill_null(pc.list_value_length(hashes), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        fingerprints = majority_bits(hashes.flatten().to_numpy(zero_copy_only=False).astype(np.int64), counts)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(fingerprints)], [*batch.schema.names[:-1], "fingerprint"])


def segment_keys(fingerprints: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of each fingerprint, as flat arrays of keys and positions in ``fingerprints``.

    ``codes`` and ``starts`` are the lists of nearby_codewords().
    """
    keys, rows = [], []
    for segment in range(4):
        exact = fingerprints >> (16 * segment) & 0xFFFF
        close = fingerprints >> (16 * ((segment + 1) % 4)) & 0xFFFF
        n = starts[close + 1] - starts[close]
        row = np.repeat(np.arange(len(fingerprints)), n)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        keys.append(segment << 28 | exact[row] << 12 | codes[starts[close][row] + nth])
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links of at most ``max_bits`` differing bits that connect all ``members`` such links connect.

    One link reaches each member at most, so a group of many close fingerprints gives no pairs of all
    with all.
    """
    links, rest = [], members
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            # Of signed numbers, bitwise_count counts the bits of the absolute value.
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= max_bits
            if near.any():
                links += [(int(at), int(x)) for x in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
    return links


def keyed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes, starts = nearby_codewords()
    for batch in batches:
        fingerprints = batch.column(0).to_numpy()
        keys, rows = segment_keys(fingerprints, codes, starts)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(fingerprints[rows])], ["key", "fingerprint"])


def linked_batches(max_bits: int):
    """Turn rows sorted by key into spanning links of each key's fingerprints."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = [], []

        def links_of(keys: np.ndarray, fingerprints: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1)) if len(keys) else np.zeros(0, int)
            ends = np.append(starts[1:], len(keys))
            found = [x for a, b in zip(starts, ends) if b - a > 1 for x in spanning_links(fingerprints[a:b], max_bits)]
            u, v = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])

        for batch in batches:
            keys, fingerprints = (batch.column(i).to_numpy() for i in (0, 1))
            if not len(keys):
                continue
            # The last key may go on in the next batch.
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or (held_keys and held_keys[-1][-1] != keys[0]):
                yield links_of(np.concatenate([*held_keys, keys[:cut]]), np.concatenate([*held, fingerprints[:cut]]))
                held_keys, held = [], []
            held_keys.append(keys[cut:])
            held.append(fingerprints[cut:])
        if held:
            yield links_of(np.concatenate(held_keys), np.concatenate(held))

    return link


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links u, v that connect all distinct values of the one column ``fingerprint`` within ``max_bits``."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the segment keys find all links of 0 to 3 differing bits only")
    keyed = fingerprints.select("fingerprint").distinct().mapInArrow(keyed_batches, "key bigint, fingerprint bigint")
    return (keyed.repartition("key").sortWithinPartitions("key", "fingerprint")
            .mapInArrow(linked_batches(max_bits), "u bigint, v bigint").distinct())


def lowest_ids(component: Column, ids: list[str]) -> Column:
    """The lowest struct of ids in a group; one with a missing id only if there is no other."""
    known = reduce(Column.__and__, [component[i].isNotNull() for i in ids])
    return F.coalesce(F.min(F.when(known, component)), F.min(component))


def group_near_duplicates(docs: DataFrame, ids: list[str], shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs``: its ``ids``, its fingerprint (bigint) and component, the lowest ids reachable.

    Links join fingerprints of at most ``max_bits`` differing bits; a component is everything joined by
    a chain of links. Null and empty texts have fingerprint 0 and link like any other. Repeated
    rows stay and share a component. Missing ids name a component only if it has no others. ``component`` is a struct of the ``ids``.
    """
    hashed = docs.select(*ids, shingle_hashes(F.col("text"), shingle_words).alias("fingerprint"))
    schema = StructType([*hashed.schema.fields[:-1], StructField("fingerprint", LongType())])
    rows = hashed.mapInArrow(fingerprinted_batches, schema).checkpoint()
    lowest = rows.groupBy("fingerprint").agg(lowest_ids(F.struct(*ids), ids).alias("component"))
    roots = connected_components(fingerprint_links(lowest, max_bits))
    in_groups = lowest.join(roots, lowest["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "component", F.coalesce("root", "fingerprint").alias("root"))
    named = in_groups.groupBy("root").agg(lowest_ids(F.col("component"), ids).alias("component"))
    components = in_groups.select("fingerprint", "root").join(named, "root").select("fingerprint", "component")
    return rows.join(components, "fingerprint").select(*ids, "fingerprint", "component")
