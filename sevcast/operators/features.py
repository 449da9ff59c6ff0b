"""Fitted feature encoding of incidents: vocabularies, one-hot blocks, unit scaling.

Fitting is two aggregations over the training rows: category counts (one
shuffle for all three columns) and the minimum and maximum of the seven
numbers. The vocabulary is a table, so it may have any size; rows find their
categories by joins with it, which Spark broadcasts only while it is small.

The vector is: reported and occurred epoch seconds, age, HHMM number, hour,
latitude, longitude, then one block per category column. A block has k - 1
slots for k categories; the last category and any category unseen at fitting
are all zeros, so scoring never fails on new text.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sevcast.operators.incidents import CATEGORY_COLUMNS, numeric_features
from sevcast.session import new_work_dir

NUMERIC_NAMES = ("reported_epoch", "occurred_epoch", "victim_age", "time_number", "hour_number", "lat", "lon")

# Source names of the category columns, as the vocabulary table reports them.
SOURCE_NAMES = {"crime_type": "crm_cd_desc", "area_name": "area_name", "victim_sex": "vict_sex"}

VOCABULARY = "column_name string, category string, rows bigint, category_index int"


def category_counts(complete: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Rows per (column, category) of the given rows, with the 0-based frequency index.

    Index order: rows descending, ties by ascending text (code points). The
    pairs are sorted over all tasks, and each task's places are shifted by
    the tasks before it, so no task ranks a whole column.
    """
    pairs = complete.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in columns])).alias("p"))
    counts = pairs.groupBy("p.column_name", "p.category").agg(F.count("*").alias("rows"))
    order = [F.col("column_name"), F.col("rows").desc(), F.col("category")]
    # Written before its places are used twice: the borders between tasks are found by sampling.
    placed = (counts.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_task", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    before = Window.partitionBy("column_name").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    # One row per column and task.
    starts = (placed.groupBy("column_name", "_task").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    index = (F.col("_start") + F.col("_place") - F.col("_first")).cast("int")
    return (placed.join(F.broadcast(starts), ["column_name", "_task"])
            .select("column_name", "category", "rows", index.alias("category_index")))


def one_hot_block(index: Column, k: int) -> Column:
    """k - 1 slots with 1.0 at ``index``; all zeros when it is null or that of the last category."""
    zero, last = F.lit(0.0), max(k - 1, 0)
    return F.when(index < last, F.concat(F.array_repeat(zero, index), F.array(F.lit(1.0)), F.array_repeat(zero, last - 1 - index))) \
        .otherwise(F.array_repeat(zero, F.lit(last)))


@dataclass
class FeatureEncoder:
    """Fitted state of the feature vector: the vocabulary table, its size per column, and numeric ranges."""

    vocabulary: DataFrame = field(compare=False)
    sizes: dict
    mins: list
    maxs: list

    @property
    def width(self) -> int:
        return len(NUMERIC_NAMES) + sum(max(self.sizes.get(c, 0) - 1, 0) for c in CATEGORY_COLUMNS)

    # -- fitting -------------------------------------------------------
    @classmethod
    def fit(cls, complete: DataFrame) -> "FeatureEncoder":
        """Fit on complete canonical incident rows; the vocabulary is written below the shared work folder."""
        vocabulary = save_vocabulary(category_counts(complete), new_work_dir(complete.sparkSession, "vocabulary"))
        sizes = {r["column_name"]: r["count"] for r in vocabulary.groupBy("column_name").count().collect()}
        stats = complete.select(*[n.alias(name) for n, name in zip(numeric_features(), NUMERIC_NAMES)]).agg(
            *[F.min(c).alias(f"min_{c}") for c in NUMERIC_NAMES],
            *[F.max(c).alias(f"max_{c}") for c in NUMERIC_NAMES]).first()
        return cls(vocabulary, sizes, [stats[f"min_{c}"] for c in NUMERIC_NAMES], [stats[f"max_{c}"] for c in NUMERIC_NAMES])

    @classmethod
    def of(cls, spark: SparkSession, categories: dict, mins: list, maxs: list) -> "FeatureEncoder":
        """An encoder with the given categories per column, in index order."""
        rows = [(c, value, 0, i) for c, values in categories.items() for i, value in enumerate(values)]
        return cls(spark.createDataFrame(rows, VOCABULARY), {c: len(v) for c, v in categories.items()}, mins, maxs)

    # -- applying ------------------------------------------------------
    def _numbers(self, scaled: bool) -> Column:
        """The seven numbers, on request scaled by their fitted range (0.5 for a constant slot, no clipping).

        A scaled number that cannot be read, such as a negative time of day, is 0.
        """
        if not scaled:
            return F.array(*numeric_features())
        return F.array(*[F.lit(0.5) if lo == hi else F.coalesce((n - F.lit(lo)) / F.lit(hi - lo), F.lit(0.0))
                         for n, lo, hi in zip(numeric_features(), self.mins, self.maxs)])

    def _with_indexes(self, df: DataFrame) -> DataFrame:
        """Add each category's index as ``_idx_<column>``; null for unseen values."""
        for c in CATEGORY_COLUMNS:
            known = self.vocabulary.where(F.col("column_name") == c).select(
                F.col("category").alias(f"_is_{c}"), F.col("category_index").alias(f"_idx_{c}"))
            df = df.join(known, F.col(c) == F.col(f"_is_{c}"), "left").drop(f"_is_{c}")
        return df

    def _blocks(self) -> list[Column]:
        return [one_hot_block(F.col(f"_idx_{c}"), self.sizes.get(c, 0)) for c in CATEGORY_COLUMNS]

    def encode(self, df: DataFrame, out: str = "features", scaled: bool = True) -> DataFrame:
        """Add the feature vector as ``out``."""
        indexed = self._with_indexes(df).withColumn(out, F.concat(self._numbers(scaled), *self._blocks()))
        return indexed.drop(*[f"_idx_{c}" for c in CATEGORY_COLUMNS])

    def encode_blocks(self, df: DataFrame, names=("crime_block", "area_block", "sex_block")) -> DataFrame:
        indexed = self._with_indexes(df).select("*", *[b.alias(name) for b, name in zip(self._blocks(), names)])
        return indexed.drop(*[f"_idx_{c}" for c in CATEGORY_COLUMNS])

    def encode_compact(self, df: DataFrame) -> DataFrame:
        """Add the scaled vector in short: ``numbers``, and as ``slots`` the places of its ones (-1 for none).

        A row keeps ten values, however large the vocabulary is.
        """
        slots, start = [], len(NUMERIC_NAMES)
        for c in CATEGORY_COLUMNS:
            last = max(self.sizes.get(c, 0) - 1, 0)
            index = F.col(f"_idx_{c}")
            slots.append(F.when(index < last, index + start).otherwise(F.lit(-1)))
            start += last
        indexed = self._with_indexes(df).withColumns({"numbers": self._numbers(True), "slots": F.array(*slots)})
        return indexed.drop(*[f"_idx_{c}" for c in CATEGORY_COLUMNS])

    # -- persistence ---------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        state = json.dumps({"sizes": self.sizes, "mins": self.mins, "maxs": self.maxs})
        spark.createDataFrame([(state,)], "encoder string").coalesce(1).write.mode("errorifexists").parquet(f"{path}/ranges")
        save_vocabulary(self.vocabulary, f"{path}/vocabulary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        state = json.loads(spark.read.parquet(f"{path}/ranges").first()[0])
        return cls(spark.read.schema(VOCABULARY).parquet(f"{path}/vocabulary"), **state)


def save_vocabulary(vocabulary: DataFrame, path: str) -> DataFrame:
    """Write a vocabulary to a new folder and return the written table."""
    vocabulary.write.mode("errorifexists").parquet(path)
    return vocabulary.sparkSession.read.schema(VOCABULARY).parquet(path)


def minmax_table(spark: SparkSession, encoder: FeatureEncoder) -> DataFrame:
    """The scaler state as a table: one row per slot. One-hot slots range from 0 to 1."""
    numbers = [(i, float(lo), float(hi)) for i, (lo, hi) in enumerate(zip(encoder.mins, encoder.maxs))]
    ones = spark.range(len(numbers), encoder.width).select(F.col("id").cast("int"), F.lit(0.0), F.lit(1.0))
    return spark.createDataFrame(numbers, "slot int, min_value double, max_value double").union(ones) \
        .withColumn("constant", F.col("min_value") == F.col("max_value"))
