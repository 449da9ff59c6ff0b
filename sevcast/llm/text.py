"""Text expressions shared by the corpus operators.

Words are maximal runs of characters other than the ASCII blanks (space, tab,
line feed, vertical tab, form feed, carriage return). A null text has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words handled at once by the vectorised helpers, which bounds a task's memory.
WORDS_AT_ONCE = 1 << 20
# Copies of one row that are unfolded together.
COPIES_AT_ONCE = 1 << 12


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def whole_text(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    # Splitting at one plain character is much faster than splitting at a pattern.
    return F.array_remove(F.split(F.regexp_replace(whole_text(text), r"[\x09-\x0D]", " "), " "), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay. Plain ASCII text takes the faster built-in."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def row_hash(df: DataFrame) -> Column:
    """One number per distinct row content, to tell rows with the same id apart."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def number_copies(rows: DataFrame, nth: str) -> DataFrame:
    """``rows`` with the column ``nth``, which numbers wholly equal rows from 0.

    Equal rows are counted before they are shuffled and unfolded by many tasks, so that a row may make up any
    share of the table.
    """
    n, first = unused_name(rows, "n_copies"), unused_name(rows, "first_copy")
    counted = rows.groupBy(*[f"`{c}`" for c in rows.columns]).agg((F.count("*") - 1).alias(n))
    runs = counted.withColumn(first, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n), F.lit(COPIES_AT_ONCE).cast("bigint"))))
    runs = runs.repartition(F.xxhash64(*[f"`{c}`" for c in rows.columns], first))
    last = F.least(F.col(first) + COPIES_AT_ONCE - 1, F.col(n))
    return runs.withColumn(nth, F.explode(F.sequence(F.col(first), last))).drop(n, first)


def text_slices(texts: pa.Array, most_bytes: int = 1 << 23) -> Iterator[pa.Array]:
    """Cut an Arrow column into runs of rows of about ``most_bytes`` (at least one row each)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def hashed_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of an Arrow string column, and the number of words of each row."""
    # ascii_lower misreads arrays that are slices of others, so the rows are copied first.
    texts = pc.fill_null(texts.cast(pa.large_string()).take(pa.array(np.arange(len(texts)))), "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = lists.flatten()
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64))
    real = pc.not_equal(pc.binary_length(flat), 0)
    coded = flat.filter(real).dictionary_encode()
    counts = np.bincount(rows[real.to_numpy(zero_copy_only=False)], minlength=len(texts))
    known = pd.util.hash_array(np.asarray(coded.dictionary.to_pylist(), dtype=object), categorize=False)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    return (known[codes] if len(codes) else np.zeros(0, np.uint64)), counts
