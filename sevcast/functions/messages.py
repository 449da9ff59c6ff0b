"""Parsing and validation of broker messages (report and prediction topics).

Values are parsed once into a VARIANT (``try_parse_json``), which keeps the
JSON type of every field, so the contract can tell a number from numeric
text, an integer from a fraction, and an absent field from a JSON null, all
with native expressions and no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The report contract: required fields in the order their errors are listed,
# then the optional ones.
REPORT_REQUIRED = ("crime_type", "coordinates", "timestamp", "area_name", "victim_age")
REPORT_OPTIONAL = ("victim_sex", "weapon_used")

# ISO-8601 instant: date, 'T', time, optional fraction, then Z or an offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
INTEGER_TEXT = r"^[+-]?\d+$"
EPOCH_SECONDS_TEXT = r"^\d+(\.\d+)?$"
# The start of year 10000, after which dates no longer have four-digit years.
MOST_EPOCH_SECONDS = 253_402_300_800

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"


def value_text(value="value") -> Column:
    """Message bytes as UTF-8 text; invalid bytes are replaced, null stays null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def parse_object(value="value") -> Column:
    """The message as a VARIANT object, or null when it is not a UTF-8 JSON object."""
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    parsed = F.when(F.is_valid_utf8(text), F.try_parse_json(text))
    return F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed)


def with_parsed(df, keep, value="value", name: str = "_doc"):
    """Add the parsed message as column ``name``, evaluated once per row.

    The parse sits in a one-element ``explode`` (a Generate node): filters on
    fields of the message cannot be pushed below it, so Catalyst cannot
    inline the parse into every field check of a ``where`` (measured at more
    than five times slower). Row count is unchanged: a null parse is kept.
    """
    return df.select(*keep, F.explode(F.array(parse_object(value))).alias(name))


def field(doc: Column, path: str) -> Column:
    """A field as a VARIANT: SQL null when absent, a variant null for JSON null."""
    return F.variant_get(doc, f"$.{path}", "variant")


def json_type(doc: Column, path: str) -> Column:
    return F.schema_of_variant(field(doc, path))


def is_missing(doc: Column, path: str) -> Column:
    f = field(doc, path)
    return f.isNull() | F.is_variant_null(f)


def is_number(doc: Column, path: str) -> Column:
    return F.coalesce(json_type(doc, path).rlike(_NUMERIC_TYPE), F.lit(False))


def is_string(doc: Column, path: str) -> Column:
    return F.coalesce(json_type(doc, path) == "STRING", F.lit(False))


def string_field(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, f"$.{path}", "string")


def report_age(doc: Column) -> Column:
    """victim_age as int: an integer number, or text of digits with optional sign."""
    is_int = F.coalesce(json_type(doc, "victim_age").rlike(_INTEGER_TYPE), F.lit(False))
    text = string_field(doc, "victim_age")
    from_text = F.when(is_string(doc, "victim_age") & text.rlike(INTEGER_TEXT), text.try_cast("int"))
    from_number = F.when(is_int, F.try_variant_get(doc, "$.victim_age", "int"))
    return F.coalesce(from_number, from_text)


def report_time(doc: Column) -> Column:
    """The instant of an ISO-8601 timestamp text; numbers and other text give null."""
    text = string_field(doc, "timestamp")
    return F.when(is_string(doc, "timestamp") & text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def report_errors(doc: Column) -> Column:
    """Reasons a report breaks the contract, in field order; ['not_json'] when unparsable."""
    checks = []
    for name in REPORT_REQUIRED:
        if name in ("crime_type", "area_name"):
            bad = ~is_string(doc, name)
        elif name == "coordinates":
            bad = ~(F.coalesce(json_type(doc, name).startswith("OBJECT"), F.lit(False))
                    & is_number(doc, "coordinates.lat") & is_number(doc, "coordinates.lon"))
        elif name == "timestamp":
            bad = report_time(doc).isNull()
        else:
            bad = report_age(doc).isNull()
        checks.append(F.when(is_missing(doc, name), F.lit(f"missing_{name}"))
                      .when(bad, F.lit(f"bad_{name}")))
    for name in REPORT_OPTIONAL:
        checks.append(F.when(~is_missing(doc, name) & ~is_string(doc, name), F.lit(f"bad_{name}")))
    return F.when(doc.isNull(), F.array(F.lit("not_json"))).otherwise(F.array_compact(F.array(*checks)))


def report_columns(doc: Column, accepted: Column) -> list[Column]:
    """Typed report fields, null unless the report is accepted."""
    def keep(c: Column, name: str) -> Column:
        return F.when(accepted, c).alias(name)
    return [
        keep(string_field(doc, "crime_type"), "crime_type"),
        keep(F.try_variant_get(doc, "$.coordinates.lat", "double"), "lat"),
        keep(F.try_variant_get(doc, "$.coordinates.lon", "double"), "lon"),
        keep(report_time(doc), "event_time"),
        keep(string_field(doc, "area_name"), "area_name"),
        keep(report_age(doc), "victim_age"),
        keep(string_field(doc, "victim_sex"), "victim_sex"),
        keep(string_field(doc, "weapon_used"), "weapon_used"),
    ]


def epoch_text_to_instant(text: Column) -> Column:
    """Decimal epoch-seconds text to an instant, truncated to the microsecond.

    Times beyond what a timestamp can hold give null.
    """
    seconds = text.try_cast("decimal(38,9)")
    in_range = F.when(seconds < MOST_EPOCH_SECONDS, seconds)
    micros = F.floor(in_range * F.lit(1000000)).try_cast("long")
    return F.when(text.rlike(EPOCH_SECONDS_TEXT), F.timestamp_micros(micros))


def prediction_columns(doc: Column) -> tuple[Column, list[Column]]:
    """Validity of a prediction message and its typed fields.

    Valid: numeric coordinates, a finite severity within [0, 1], a string
    crime type and a timestamp text of decimal epoch seconds.
    """
    severity = F.try_variant_get(doc, "$.severity", "double")
    ts_text = string_field(doc, "timestamp")
    event_time = epoch_text_to_instant(ts_text)
    valid = (doc.isNotNull()
             & is_number(doc, "coordinates.lat") & is_number(doc, "coordinates.lon")
             & is_number(doc, "severity") & ~F.isnan(severity) & severity.between(0.0, 1.0)
             & is_string(doc, "crime_type") & is_string(doc, "timestamp") & event_time.isNotNull())
    cols = [
        F.try_variant_get(doc, "$.coordinates.lat", "double").alias("lat"),
        F.try_variant_get(doc, "$.coordinates.lon", "double").alias("lon"),
        severity.alias("severity"),
        (1.0 - severity).alias("risk"),
        string_field(doc, "crime_type").alias("crime_type"),
        event_time.alias("event_time"),
        F.to_date(event_time).alias("event_date"),
    ]
    return F.coalesce(valid, F.lit(False)), cols


def epoch_seconds_text(ts: Column) -> Column:
    """Epoch seconds of an instant as plain decimal text with at least one decimal.

    Formats through a decimal, so 1708007400 gives '1708007400.0' and a
    fraction keeps its digits without trailing zeros.
    """
    micros = F.unix_micros(ts).cast("decimal(38,0)")
    text = (micros / F.lit(1000000)).cast("decimal(38,6)").cast("string")
    trimmed = F.regexp_replace(text, r"0+$", "")
    return F.regexp_replace(trimmed, r"\.$", ".0")
