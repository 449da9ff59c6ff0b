"""Watch the deployed scorer: write latency, feature drift and error rates across groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sevcast.operators.evaluation import DEFAULT_THRESHOLD
from sevcast.operators.incidents import numeric_features

MESSAGE_KEY = ["topic", "partition", "offset"]
LATENCY_TARGET_MICROS = 5_000_000

# Export names of the seven numeric features, in the order of the feature vector.
NUMERIC_SOURCES = ("date_rptd", "date_occ", "vict_age", "time_occ", "hour_occ", "lat", "lon")


def batch_latency(writes: DataFrame, messages: DataFrame) -> DataFrame:
    """Per micro-batch, the delay from a report's broker time to its first confirmed write in that batch.

    Joining on the message key first leaves rows where the per-batch grouping needs them, so each table is
    shuffled once.
    """
    sent = messages.groupBy(*MESSAGE_KEY).agg(F.min("timestamp").alias("sent_at"))
    answered = writes.where(F.col("written_at").isNotNull()).join(sent, MESSAGE_KEY)
    delays = answered.groupBy(*MESSAGE_KEY, "batch_id").agg(
        (F.unix_micros(F.min("written_at")) - F.unix_micros(F.min("sent_at"))).alias("micros"))
    return delays.groupBy("batch_id").agg(
        F.count("*").alias("reports"), (F.avg("micros") / 1e6).alias("mean_delay_s"),
        (F.max("micros") / 1e6).alias("max_delay_s"),
        F.count(F.when(F.col("micros") < LATENCY_TARGET_MICROS, 1)).alias("within_target"))


def feature_drift(accepted: DataFrame, complete: DataFrame) -> DataFrame:
    """Daily share of accepted reports whose numeric features leave the range of the ``complete`` history.

    ``accepted`` keeps the broker time as ``timestamp``. Only the seven ranges travel to the driver.
    """
    history = complete.select(*[c.alias(name) for c, name in zip(numeric_features(), NUMERIC_SOURCES)])
    ranges = history.agg(*[F.struct(F.min(n).alias("low"), F.max(n).alias("high")).alias(n) for n in NUMERIC_SOURCES]).first()
    hour = F.hour("event_time")
    live = dict(zip(NUMERIC_SOURCES, (
        F.unix_micros("timestamp") / 1e6, F.unix_micros("event_time") / 1e6, F.col("victim_age"),
        hour * 100 + F.minute("event_time"), hour, F.col("lat"), F.col("lon"))))

    def outside(name: str) -> Column:
        low, high = ranges[name]
        # A constant feature is scaled to 0.5 whatever its value, and without history there is no range.
        left = F.lit(False) if low == high else (live[name] < low) | (live[name] > high)
        return F.struct(F.lit(name).alias("feature"), F.count(F.when(left, 1)).alias("outside"))

    days = accepted.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count("*").alias("reports"), F.array(*[outside(n) for n in NUMERIC_SOURCES]).alias("features"))
    return days.select("day", "reports", F.inline("features")).select(
        "day", "feature", "reports", "outside", (F.col("outside") / F.col("reports")).alias("outside_share"))


def score_audit(scores: DataFrame, records: DataFrame) -> DataFrame:
    """Error rates per run and group: ``scores`` (one row per score) with the latest version of each record.

    Each score counts once under its area, its victim sex and its victim descent.
    """
    def code(c: str) -> Column:
        return F.coalesce(F.nullif(F.upper(F.trim(F.col(c).cast("string"))), F.lit("")), F.lit("unrecorded"))

    groups = F.array(*[F.struct(F.lit(c).alias("attribute"), code(c).alias("value")) for c in ("area", "vict_sex", "vict_descent")])
    rows = scores.join(records, "record_no").select("run_id", "label", "score", F.inline(groups))
    raised = F.col("score") > DEFAULT_THRESHOLD
    return rows.groupBy("run_id", "attribute", "value").agg(
        F.count("*").alias("rows"), F.avg("score").alias("mean_score"),
        F.avg(F.when(F.col("label") == 0, raised.cast("double"))).alias("part1_missed"),
        F.avg(F.when(F.col("label") == 1, (~raised).cast("double"))).alias("part2_raised"))
