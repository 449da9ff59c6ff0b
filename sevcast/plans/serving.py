"""Scoring jobs for JSON requests and dashboard form entries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sevcast.functions import messages as msg
from sevcast.operators import network as nn
from sevcast.operators.evaluation import DEFAULT_THRESHOLD
from sevcast.operators.model import SeverityModel
from sevcast.plans.modeling import load_model
from sevcast.session import ensure_utc
from sevcast.sources.tables import read_table

# Form labels of victim sex and the training codes they map to.
FORM_SEX_CODES = {"Male": "M", "Female": "F", "Other": "X"}


def request_rows(doc: Column, width: int) -> tuple[Column, Column]:
    """(error message or null, rows as array<array<double>>) of a parsed request body."""
    data = F.try_variant_get(doc, "$.data", "array<variant>")
    def row_ok(r):
        cells = F.try_variant_get(r, "$", "array<variant>")
        return (F.coalesce(F.schema_of_variant(r).startswith("ARRAY"), F.lit(False))
                & (F.size(cells) == width)
                & F.forall(cells, lambda c: F.coalesce(
                    F.schema_of_variant(c).rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"),
                    F.lit(False))))
    error = (F.when(doc.isNull(), F.lit("request body is not a JSON object"))
             .when(data.isNull(), F.lit("data must be an array of rows"))
             .when(F.size(data) == 0, F.lit("data must not be empty"))
             .when(~F.forall(data, row_ok), F.lit(f"every row must hold exactly {width} numbers")))
    rows = F.transform(data, lambda r: F.try_variant_get(r, "$", "array<double>"))
    return error, rows


def classes_expr(spark: SparkSession, model: SeverityModel, rows: Column) -> Column:
    """Class per data row (1 when the probability exceeds 0.5), one NumPy pass per Arrow batch."""
    bc = model.broadcast(spark)
    width = model.width

    @F.pandas_udf("array<int>")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        state = nn.from_bytes(bc.value)
        for s in batches:
            sizes = [0 if r is None else len(r) for r in s]
            blocks = [np.vstack(list(r)) for r in s if r is not None and len(r)]
            x = np.vstack(blocks).astype(np.float32) if blocks else np.zeros((0, width), np.float32)
            cls = (nn.predict(state, x) > DEFAULT_THRESHOLD).astype(np.int32) if len(x) else np.zeros(0, np.int32)
            out, start = [], 0
            for n, r in zip(sizes, s):
                out.append(None if r is None else cls[start:start + n].tolist())
                start += n
            yield pd.Series(out)

    return classify(rows)


def answer_requests(spark: SparkSession, model: SeverityModel, requests: DataFrame) -> DataFrame:
    """One reply per request: {"crime_severity": [...]} or {"error": message}."""
    parsed = msg.with_parsed(requests.select("request_id", F.col("body").cast("binary").alias("value")),
                             ["request_id"])
    error, rows = request_rows(F.col("_doc"), model.width)
    staged = parsed.select("request_id", error.alias("_error"), F.when(error.isNull(), rows).alias("_rows"))
    classes = classes_expr(spark, model, F.col("_rows"))
    ok = F.col("_error").isNull()
    reply = F.when(ok, F.to_json(F.struct(classes.alias("crime_severity")))) \
        .otherwise(F.to_json(F.struct(F.col("_error").alias("error"))))
    return staged.select("request_id", ok.alias("ok"), reply.alias("reply"))


def score_json_requests(spark: SparkSession, data_dir: str, **choice: str) -> DataFrame:
    """Answer batched JSON scoring requests with the saved model that ``choice`` names (see load_model)."""
    ensure_utc(spark)
    model = load_model(spark, data_dir, **choice)
    return answer_requests(spark, model, read_table(spark, data_dir, "score_requests"))


def score_endpoint_requests(spark: SparkSession, data_dir: str, **choice: str) -> DataFrame:
    """Answer requests built from scaled feature vectors; those of the chosen model's width get a class per row."""
    ensure_utc(spark)
    model = load_model(spark, data_dir, **choice)
    return answer_requests(spark, model, read_table(spark, data_dir, "endpoint_requests"))


def form_errors() -> Column:
    age, t, h, sex = F.col("vict_age"), F.col("time_occ"), F.col("hour_occ"), F.col("vict_sex")
    return F.array_compact(F.array(
        F.when(age.isNull() | ~age.between(0, 120), F.lit("vict_age")),
        F.when(t.isNull() | ~t.between(0, 2359), F.lit("time_occ")),
        F.when(h.isNull() | ~h.between(0, 23), F.lit("hour_occ")),
        F.when(sex.isNull() | ~sex.isin(*FORM_SEX_CODES), F.lit("vict_sex")),
        F.when(F.col("date_occ") > F.col("date_rptd"), F.lit("dates"))))


def form_to_canonical(forms: DataFrame) -> DataFrame:
    """Map form fields to the training columns; the hour comes from time_occ."""
    sex = F.create_map(*[x for k, v in FORM_SEX_CODES.items() for x in (F.lit(k), F.lit(v))])
    return forms.select(
        "entry_id",
        F.to_timestamp("date_rptd").alias("reported_at"), F.to_timestamp("date_occ").alias("occurred_at"),
        F.col("time_occ").alias("time_hhmm"), F.col("vict_age").alias("victim_age"),
        F.col("crm_cd_desc").alias("crime_type"), "area_name",
        F.try_element_at(sex, F.col("vict_sex")).alias("victim_sex"), "lat", "lon")


def score_forms(spark: SparkSession, model: SeverityModel, forms: DataFrame) -> DataFrame:
    checked = forms.withColumn("errors", form_errors()).withColumn("valid", F.size("errors") == 0)
    valid = model.score(spark, form_to_canonical(checked.where("valid")), out="severity").select("entry_id", "severity")
    return checked.select("entry_id", "valid", "errors").join(valid, "entry_id", "left")


def score_form_requests(spark: SparkSession, data_dir: str, **choice: str) -> DataFrame:
    """Validate dashboard form entries, map them to training columns and score valid ones."""
    ensure_utc(spark)
    model = load_model(spark, data_dir, **choice)
    return score_forms(spark, model, read_table(spark, data_dir, "form_entries"))
