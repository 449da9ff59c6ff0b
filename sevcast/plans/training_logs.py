"""Jobs over the per-epoch metric log of training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sevcast.operators import training_logs as logs
from sevcast.sources.tables import read_table


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run and step with all ten training and validation metrics."""
    return logs.pivot_history(read_table(spark, data_dir, "metric_log"))


_RESOLVED = """
  SELECT run_id, key, step, arg_max(value, (timestamp, CASE WHEN isnan(value) THEN 1 ELSE 0 END, value)) AS value
  FROM (SELECT DISTINCT * FROM metric_log)
  GROUP BY ALL"""

TRAINING_HISTORY_SQL = f"""
  SELECT run_id, step,
    max(value) FILTER (WHERE key = 'loss') AS loss, max(value) FILTER (WHERE key = 'accuracy') AS accuracy,
    max(value) FILTER (WHERE key = 'precision') AS precision, max(value) FILTER (WHERE key = 'recall') AS recall,
    max(value) FILTER (WHERE key = 'auc') AS auc, max(value) FILTER (WHERE key = 'val_loss') AS val_loss,
    max(value) FILTER (WHERE key = 'val_accuracy') AS val_accuracy,
    max(value) FILTER (WHERE key = 'val_precision') AS val_precision,
    max(value) FILTER (WHERE key = 'val_recall') AS val_recall, max(value) FILTER (WHERE key = 'val_auc') AS val_auc
  FROM ({_RESOLVED}) GROUP BY run_id, step"""


def early_stopping_epoch(spark: SparkSession, data_dir: str, patience: int = 10) -> DataFrame:
    """Per run: where patience-based stopping on validation AUC stops, and the best AUC step."""
    return logs.early_stopping(training_history(spark, data_dir), patience=patience)


EARLY_STOPPING_EPOCH_SQL = f"""
  WITH h AS (SELECT run_id, step, val_auc AS v, row_number() OVER (PARTITION BY run_id ORDER BY step) AS idx,
                    max(CASE WHEN NOT isnan(val_auc) THEN val_auc END) OVER (PARTITION BY run_id ORDER BY step
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
             FROM ({TRAINING_HISTORY_SQL})),
  m AS (SELECT *, coalesce(v IS NOT NULL AND NOT isnan(v) AND (prev_best IS NULL OR v > prev_best), false) AS improves FROM h),
  w AS (SELECT *, idx - coalesce(max(CASE WHEN improves THEN idx END) OVER (PARTITION BY run_id ORDER BY step
                     ROWS UNBOUNDED PRECEDING), 0) AS waited FROM m)
  SELECT run_id, max(step) AS last_step, min(step) FILTER (WHERE waited >= 10) AS stop_step,
         max(step) FILTER (WHERE improves) AS best_auc_step, arg_max(v, step) FILTER (WHERE improves) AS best_val_auc
  FROM w GROUP BY run_id"""


def best_checkpoint_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the step with the lowest validation loss (smallest step on a tie)."""
    return logs.best_checkpoint(training_history(spark, data_dir))


BEST_CHECKPOINT_EPOCH_SQL = f"""
  SELECT run_id, arg_min(step, (val_loss, step)) FILTER (WHERE val_loss IS NOT NULL AND NOT isnan(val_loss)) AS best_step,
         min(val_loss) FILTER (WHERE val_loss IS NOT NULL AND NOT isnan(val_loss)) AS best_val_loss
  FROM ({TRAINING_HISTORY_SQL}) GROUP BY run_id"""


def run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged training run: where stopping ends it, which step a save-best checkpoint keeps,
    and how the run is registered (versions, and whether one serves in production)."""
    from pyspark.sql import functions as F

    history = training_history(spark, data_dir)
    stops = logs.early_stopping(history)
    best = logs.best_checkpoint(history)
    registry = read_table(spark, data_dir, "model_versions").groupBy("run_id").agg(
        F.count("*").alias("registrations"),
        F.max((F.lower(F.trim("stage")) == "production").cast("int")).alias("_prod"))
    return (stops.join(best, "run_id").join(registry, "run_id", "left")
            .select("run_id", "last_step", "stop_step", "best_auc_step", "best_val_auc", "best_step",
                    "best_val_loss", F.coalesce("registrations", F.lit(0)).cast("long").alias("registrations"),
                    (F.coalesce("_prod", F.lit(0)) == 1).alias("in_production")))


RUN_OVERVIEW_SQL = f"""
  WITH s AS ({EARLY_STOPPING_EPOCH_SQL}), b AS ({BEST_CHECKPOINT_EPOCH_SQL}),
  r AS (SELECT run_id, count(*) AS registrations, bool_or(lower(trim(stage)) = 'production') AS prod
        FROM model_versions GROUP BY run_id)
  SELECT s.run_id, last_step, stop_step, best_auc_step, best_val_auc, best_step, best_val_loss,
         coalesce(r.registrations, 0) AS registrations, coalesce(r.prod, false) AS in_production
  FROM s JOIN b USING (run_id) LEFT JOIN r USING (run_id)"""
