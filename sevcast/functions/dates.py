"""Date and time-of-day expressions for incident exports and form entries.

All of them are native Spark expressions, so they stay inside whole-stage
code generation. Parsing assumes a UTC session (see ``session.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date text layouts found in incident exports: US 12-hour timestamps and ISO
# dates. Anything else (blanks around the text included) parses to null.
INCIDENT_DATE_FORMATS = ("MM/dd/yyyy hh:mm:ss a", "yyyy-MM-dd")

# Day number of 1970-01-01 when 0001-01-01 is day 1 (proleptic Gregorian).
ORDINAL_OF_UNIX_EPOCH = 719163


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_incident_date(c, formats=INCIDENT_DATE_FORMATS) -> Column:
    """Exported date text to a timestamp; unparsable text gives null."""
    c = _col(c)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in formats])


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp, as a double."""
    return F.unix_seconds(_col(ts)).cast("double")


def padded_hhmm(c) -> Column:
    """HHMM integer as four characters: 5 -> '0005'; longer text is cut."""
    return F.lpad(_col(c).cast("string"), 4, "0")


def hour_from_hhmm(text) -> Column:
    """The number in the first two characters of the padded time."""
    return F.substring(_col(text), 1, 2).try_cast("double")


def hhmm_number(text) -> Column:
    """The padded time read back as a number: '0930' -> 930.0."""
    return _col(text).try_cast("double")


def day_ordinal(d) -> Column:
    """Date to its day number with 0001-01-01 as day 1."""
    return (F.unix_date(_col(d)) + F.lit(ORDINAL_OF_UNIX_EPOCH)).cast("int")


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC (the session zone)."""
    return F.to_date(_col(ts))


def timestamp_to_epoch(ts) -> Column:
    """Epoch seconds of an instant as a double, keeping the fraction."""
    return F.unix_micros(_col(ts)) / F.lit(1e6)
