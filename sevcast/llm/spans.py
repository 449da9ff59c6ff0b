"""Places of pattern matches in text, with built-in functions only.

A span has ``start`` and ``end`` in code points (end exclusive), a ``kind`` and the matched ``value``. Patterns use
possessive repeats and look-behinds, so that very long runs of one kind of character take linear time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sevcast.llm.text import let

MATCHES_AT_ONCE = 256
SPAN = "struct<start: int, kind_no: int, end: int, kind: string, value: string>"


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def matches(text: Column, pattern: str, kind: str, kind_no: int) -> Column:
    """Leftmost non-overlapping matches. The text between matches, from ``split``, gives their places."""
    def placed(pairs: Column, at: Column) -> Column:
        zero = F.struct(no_spans().alias("spans"), at.alias("at"))

        def step(acc: Column, pair: Column) -> Column:
            start = acc["at"] + F.length(pair["gap"])
            end = start + F.length(pair["value"])
            span = F.struct(start.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"),
                            F.lit(kind).alias("kind"), pair["value"].alias("value"))
            return F.struct(F.concat(acc["spans"], F.array(span)).alias("spans"), end.alias("at"))

        return F.aggregate(pairs, zero, step)

    def place(found: Column, between: Column) -> Column:
        pairs = F.transform(found, lambda v, i: F.struct(F.get(between, i).alias("gap"), v.alias("value")))
        zero = F.struct(F.array().cast(f"array<array<{SPAN}>>").alias("runs"), F.lit(0).alias("at"))
        # Appending copies an array, so spans are gathered in short runs: thousands of matches take linear time.
        firsts = F.sequence(F.lit(1), F.size(found), F.lit(MATCHES_AT_ONCE))
        return let(pairs, lambda pairs: F.aggregate(firsts, zero, lambda acc, first: let(
            placed(F.slice(pairs, first, MATCHES_AT_ONCE), acc["at"]), lambda own: F.struct(
                F.concat(acc["runs"], F.array(own["spans"])).alias("runs"), own["at"].alias("at"))), lambda acc: F.flatten(acc["runs"])))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda x: F.when(F.size(x) == 0, no_spans()).otherwise(
        let(F.split(text, pattern, -1), lambda between: place(x, between))))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def in_order(*spans: Column) -> Column:
    """All spans by start, then kind."""
    return F.sort_array(F.concat(*spans))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def touches(spans: Column, start: Column, end: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < end) & (start < s["end"]))


def redact(text: Column, spans: Column, replacement: Callable[[Column], Column]) -> Column:
    """``text`` with each span replaced; of overlapping spans the first one counts."""
    zero = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))

    def step(acc: Column, s: Column) -> Column:
        kept = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        after = F.struct(F.concat(acc["parts"], F.array(kept, replacement(s))).alias("parts"), s["end"].alias("at"))
        return F.when(s["start"] >= acc["at"], after).otherwise(acc)

    return F.aggregate(spans, zero, step, lambda acc: F.concat(
        F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))))
