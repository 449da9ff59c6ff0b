"""Per-epoch training metrics: pivoted history, early stopping and best checkpoint.

The metric log holds one value per row. Values are resolved per run, key and
step in one aggregation (latest timestamp wins, then the greatest value, NaN
above all numbers, which is Spark's double ordering), so the windows below
only ever see one row per run and step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The ten logged metrics, training then validation.
HISTORY_KEYS = ("loss", "accuracy", "precision", "recall", "auc",
                "val_loss", "val_accuracy", "val_precision", "val_recall", "val_auc")


def pivot_history(log: DataFrame, keys=HISTORY_KEYS) -> DataFrame:
    """One row per run and step that has any row, one column per metric (null when not logged)."""
    aggs = [F.max(F.when(F.col("key") == k, F.struct("timestamp", "value")))["value"].alias(k) for k in keys]
    return log.groupBy("run_id", "step").agg(*aggs)


def _usable(c: str):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def early_stopping(history: DataFrame, patience: int = 10, monitor: str = "val_auc") -> DataFrame:
    """Where patience-based stopping on a rising metric stops, and the best step.

    A step improves when its value is strictly above every earlier value of
    the run; null and NaN never improve. The stop step is the first step at
    which the count of steps since the last improvement (or since the start)
    reaches ``patience``.
    """
    order = Window.partitionBy("run_id").orderBy("step")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.col(monitor)
    prev_best = F.max(F.when(_usable(monitor), value)).over(earlier)
    marked = history.select(
        "run_id", "step", value.alias("v"), F.row_number().over(order).alias("idx"),
        (_usable(monitor) & (prev_best.isNull() | (value > prev_best))).alias("improves"))
    last_improvement = F.max(F.when(F.col("improves"), F.col("idx"))).over(upto)
    waited = marked.withColumn("waited", F.col("idx") - F.coalesce(last_improvement, F.lit(0)))
    return waited.groupBy("run_id").agg(
        F.max("step").alias("last_step"),
        F.min(F.when(F.col("waited") >= patience, F.col("step"))).alias("stop_step"),
        F.max(F.when(F.col("improves"), F.struct("step", "v"))).alias("_best")) \
        .select("run_id", "last_step", "stop_step", F.col("_best.step").alias("best_auc_step"),
                F.col("_best.v").alias("best_val_auc"))


def best_checkpoint(history: DataFrame, monitor: str = "val_loss") -> DataFrame:
    """The step a save-best checkpoint keeps: lowest value, smallest step on a tie."""
    best = F.min(F.when(_usable(monitor), F.struct(F.col(monitor).alias("v"), F.col("step").alias("s"))))
    return history.groupBy("run_id").agg(best.alias("_b")).select(
        "run_id", F.col("_b.s").alias("best_step"), F.col("_b.v").alias("best_val_loss"))
