"""Cleaning and curation of historical incident exports.

The export holds one row per record and monthly extract, with dirty dates,
out-of-range values, repeated rows and later versions of the same record.
These operators keep every row visible: canonical typing turns bad values
into nulls, quarantine attaches reasons instead of dropping, and the curated
view keeps the latest version of each record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sevcast.functions.dates import (epoch_seconds, hhmm_number, hour_from_hhmm,
                                     padded_hhmm, parse_incident_date)
from sevcast.session import path_exists

# The ten modelling columns of the canonical incident table, in feature order
# of their use; a row is complete when none of them is null (or NaN).
MODEL_COLUMNS = ("reported_at", "occurred_at", "time_hhmm", "victim_age", "crime_type",
                 "area_name", "victim_sex", "lat", "lon", "part_code")

CATEGORY_COLUMNS = ("crime_type", "area_name", "victim_sex")

# Victim sex codes accepted by the form rules.
VALID_SEX_CODES = ("M", "F", "X")

# Class weights of the training loss: label 1 (not Part 1) counts double.
CLASS_WEIGHTS = {0: 1.0, 1: 2.0}


def canonical_incidents(raw: DataFrame, keep: tuple[str, ...] = ("record_no", "exported_at")) -> DataFrame:
    """Map the raw export to the canonical typed columns, one row per row.

    Dates are parsed (unparsable text gives null); text is not trimmed or
    re-cased; NaN coordinates stay NaN. ``keep`` adds raw columns as-is.
    """
    cols = [
        F.col("record_no").alias("incident_id"),
        parse_incident_date("date_rptd").alias("reported_at"),
        parse_incident_date("date_occ").alias("occurred_at"),
        F.col("time_occ").alias("time_hhmm"),
        F.col("vict_age").alias("victim_age"),
        F.col("crm_cd_desc").alias("crime_type"),
        F.col("area_name"),
        F.col("vict_sex").alias("victim_sex"),
        F.col("lat"),
        F.col("lon"),
        F.col("part_1_2").alias("part_code"),
        F.col("exported_at"),
    ]
    extra = [F.col(c) for c in keep if c not in ("exported_at",) and c != "incident_id"]
    return raw.select(*cols, *extra)


def is_complete(prefix: str = "") -> Column:
    """True when no modelling column is null and no coordinate is NaN."""
    cond = F.lit(True)
    for c in MODEL_COLUMNS:
        cond = cond & F.col(prefix + c).isNotNull()
    return cond & ~F.isnan(F.col(prefix + "lat")) & ~F.isnan(F.col(prefix + "lon"))


def complete_incidents(canonical: DataFrame) -> DataFrame:
    """Keep rows complete in the ten modelling columns; values are not range-checked."""
    return canonical.where(is_complete())


def label_of(part_code) -> Column:
    """Binary label: Part 1 gives 0, any other value gives 1."""
    part_code = F.col(part_code) if isinstance(part_code, str) else part_code
    return F.when(part_code == 1, F.lit(0)).otherwise(F.lit(1)).cast("int")


def weight_of(label) -> Column:
    label = F.col(label) if isinstance(label, str) else label
    return F.when(label == 1, F.lit(CLASS_WEIGHTS[1])).otherwise(F.lit(CLASS_WEIGHTS[0]))


def numeric_features() -> list[Column]:
    """The seven numbers of the feature vector, in order, from canonical columns."""
    text = padded_hhmm("time_hhmm")
    return [
        epoch_seconds("reported_at"),
        epoch_seconds("occurred_at"),
        F.col("victim_age").cast("double"),
        hhmm_number(text),
        hour_from_hhmm(text),
        F.col("lat").cast("double"),
        F.col("lon").cast("double"),
    ]


def range_errors(age="vict_age", time="time_occ", sex="vict_sex") -> Column:
    """Rules enforced by the incident form, as an ordered array of failed names."""
    a, t, s = F.col(age), F.col(time), F.col(sex)
    return F.array_compact(F.array(
        F.when(a.isNull() | ~a.between(0, 120), F.lit("vict_age")),
        F.when(t.isNull() | ~t.between(0, 2359), F.lit("time_occ")),
        F.when(s.isNull() | ~s.isin(*VALID_SEX_CODES), F.lit("vict_sex")),
    ))


def quarantine_reasons() -> Column:
    """Every data-quality reason of a raw export row, in a fixed order.

    Unparsable dates, nulls (NaN for coordinates) in modelling columns, range
    violations not already reported as null, and occurrence after report.
    """
    rptd = parse_incident_date("date_rptd")
    occ = parse_incident_date("date_occ")
    checks = [
        F.when(rptd.isNull(), F.lit("date_rptd")),
        F.when(occ.isNull(), F.lit("date_occ")),
    ]
    for c in ("time_occ", "vict_age", "crm_cd_desc", "area_name", "vict_sex", "part_1_2", "lat", "lon"):
        missing = F.col(c).isNull()
        if c in ("lat", "lon"):
            missing = missing | F.isnan(F.col(c))
        checks.append(F.when(missing, F.lit(f"null_{c}")))
    age, time, sex = F.col("vict_age"), F.col("time_occ"), F.col("vict_sex")
    checks += [
        F.when(age.isNotNull() & ~age.between(0, 120), F.lit("vict_age")),
        F.when(time.isNotNull() & ~time.between(0, 2359), F.lit("time_occ")),
        F.when(sex.isNotNull() & ~sex.isin(*VALID_SEX_CODES), F.lit("vict_sex")),
        F.when(occ > rptd, F.lit("occ_after_rptd")),
    ]
    return F.array_compact(F.array(*checks))


def latest_versions(raw: DataFrame, key: str = "record_no", order: str = "exported_at") -> DataFrame:
    """One row per record: the version with the greatest export time.

    A ``max_by`` aggregation is combined map-side, so a record repeated in
    many extracts (or many copies of one row) never lands whole in one task.
    """
    others = [c for c in raw.columns if c != key]
    latest = raw.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_v"))
    return latest.select(key, *[F.col("_v")[c].alias(c) for c in others]).select(*raw.columns)


# Curated tables are partitioned by a hash of the record number into this many
# buckets: merges rewrite only the buckets an extract touches. The count is part
# of the table's layout, so it must not change once a table exists.
RECORD_BUCKETS = 64


def record_bucket(key: str = "record_no") -> Column:
    return F.pmod(F.xxhash64(key), F.lit(RECORD_BUCKETS)).cast("int")


def upsert_latest(spark: SparkSession, updates: DataFrame, table_path: str,
                  key: str = "record_no", order: str = "exported_at") -> DataFrame:
    """Merge an extract into the curated latest-version table at ``table_path``.

    A newer version replaces an older one and an older or equal one never
    replaces a newer one, so merges are idempotent and order-independent.
    Columns are matched by name; one that either side lacks is null in its
    rows. Only the buckets that the extract touches are read, merged and
    overwritten (dynamic partition overwrite). The merged rows are
    checkpointed first, so the write never reads the files it replaces. They are
    gathered by bucket, or every task would write a small file into every bucket;
    large buckets are spread over several tasks.
    """
    staged = updates.withColumn("record_bucket", record_bucket(key))
    touched = [r[0] for r in staged.select("record_bucket").distinct().collect()]
    merged_input = staged
    if path_exists(spark, table_path):
        current = spark.read.option("mergeSchema", "true").parquet(table_path)
        merged_input = current.where(F.col("record_bucket").isin(touched)).unionByName(staged, allowMissingColumns=True)
    merged = latest_versions(merged_input, key, order).hint("rebalance", F.col("record_bucket")).checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("record_bucket").parquet(table_path))
    return read_curated(spark, table_path)


def read_curated(spark: SparkSession, table_path: str) -> DataFrame:
    """The curated latest-version table without its partition column."""
    # Buckets written before a column was added lack it.
    return spark.read.option("mergeSchema", "true").parquet(table_path).drop("record_bucket")
