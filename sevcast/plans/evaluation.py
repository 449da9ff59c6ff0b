"""Jobs over stored scoring runs (``incident_scores``) and the model registry.

Repeated rows count once (copies share run and record) and rows without a
score are left out of the metrics. The ``*_SQL`` constants state the same
results in DuckDB SQL; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sevcast.operators import evaluation as ev
from sevcast.operators.scoring import severity_levels
from sevcast.session import ensure_utc, new_work_dir
from sevcast.sources.tables import read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "incident_scores")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.distinct_scored(_scores(spark, data_dir).select("run_id", "record_no", "label", "score"))


_DISTINCT = "SELECT DISTINCT run_id, record_no, label, score FROM incident_scores"
_SCORED = f"SELECT * FROM ({_DISTINCT}) WHERE score IS NOT NULL"
_RUNNING = f"""
  WITH c AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos,
                    count(*) FILTER (WHERE label <> 1) AS neg FROM ({_SCORED}) GROUP BY ALL)
  SELECT run_id, score, pos, neg,
         sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         lag(pos) OVER o AS prev_pos, lead(pos) OVER o AS next_pos, lead(neg) OVER o AS next_neg,
         sum(pos) OVER r AS P, sum(neg) OVER r AS N
  FROM c WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING),
                o AS (PARTITION BY run_id ORDER BY score DESC), r AS (PARTITION BY run_id)"""


def severity_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, Medium or High level, confidence and recommended response per scored incident."""
    scored = _scored(spark, data_dir)
    return severity_levels(scored.withColumn("risk", 1.0 - F.col("score")), score="score").select(
        "run_id", "record_no", F.col("record_no").cast("string").alias("report_id"), "risk",
        "severity_level", "level_name", "confidence_score", "recommended_response")


SEVERITY_RESPONSE_SQL = f"""
  SELECT run_id, record_no, CAST(record_no AS VARCHAR) AS report_id, 1 - score AS risk,
         CAST(CASE WHEN 1 - score < 1/3 THEN 0 WHEN 1 - score < 2/3 THEN 1 ELSE 2 END AS INTEGER) AS severity_level,
         CASE WHEN 1 - score < 1/3 THEN 'Low' WHEN 1 - score < 2/3 THEN 'Medium' ELSE 'High' END AS level_name,
         greatest(score, 1 - score) AS confidence_score,
         CASE WHEN 1 - score < 1/3 THEN 'routine follow-up' WHEN 1 - score < 2/3 THEN 'patrol review'
              ELSE 'immediate dispatch' END AS recommended_response
  FROM ({_SCORED})"""


def threshold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class prediction per stored score: 1 only when score > 0.5."""
    rows = ev.distinct_scored(_scores(spark, data_dir).select("run_id", "record_no", "label", "score"),
                              keep_null_scores=True)
    return rows.withColumn("predicted", ev.predicted_class("score"))


THRESHOLD_SCORES_SQL = f"""
  SELECT run_id, record_no, label, score, CAST(CASE WHEN score > 0.5 THEN 1 WHEN score <= 0.5 THEN 0 END AS INTEGER) AS predicted
  FROM ({_DISTINCT})"""


def argmax_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable of three severity levels, first position winning ties."""
    rows = (_scores(spark, data_dir).where(F.col("level_probs").isNotNull())
            .select("run_id", "record_no", "level_probs").dropDuplicates(["run_id", "record_no"]))
    level = ev.argmax_position("level_probs")
    return rows.select("run_id", "record_no", level.alias("level"),
                       F.element_at("level_probs", level + 1).alias("level_prob"))


ARGMAX_LEVEL_SQL = """
  WITH d AS (SELECT DISTINCT run_id, record_no, level_probs FROM incident_scores WHERE level_probs IS NOT NULL),
  m AS (SELECT *, list_max(list_filter(level_probs, lambda x: x IS NOT NULL AND NOT isnan(x))) AS best FROM d)
  SELECT run_id, record_no, CAST(list_position(level_probs, best) - 1 AS INTEGER) AS level, best AS level_prob FROM m"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four (label, predicted) cells per run, zero cells included."""
    return ev.confusion_matrix(ev.class_counts(ev.own_counts(_scored(spark, data_dir))))


_CELLS = f"""
  SELECT run_id,
    count(*) FILTER (WHERE label = 0 AND score <= 0.5) AS tn, count(*) FILTER (WHERE label = 0 AND score > 0.5) AS fp,
    count(*) FILTER (WHERE label = 1 AND score <= 0.5) AS fn, count(*) FILTER (WHERE label = 1 AND score > 0.5) AS tp,
    count(*) AS n
  FROM ({_SCORED}) GROUP BY run_id"""

CONFUSION_MATRIX_SQL = f"""
  WITH c AS ({_CELLS})
  SELECT run_id, 0 AS label, 0 AS predicted, tn AS rows FROM c UNION ALL
  SELECT run_id, 0, 1, fp FROM c UNION ALL SELECT run_id, 1, 0, fn FROM c UNION ALL SELECT run_id, 1, 1, tp FROM c"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per run, with accuracy and averages."""
    return ev.classification_report(ev.class_counts(ev.own_counts(_scored(spark, data_dir))))


CLASSIFICATION_REPORT_SQL = f"""
  WITH c AS ({_CELLS}),
  m AS (SELECT run_id, n, tn + fp AS s0, fn + tp AS s1,
          CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
          CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
          CASE WHEN n = 0 THEN 0.0 ELSE (tn + tp) / n END AS acc FROM c),
  f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
                  CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM m)
  SELECT run_id, '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f UNION ALL
  SELECT run_id, '1', p1, r1, f1, s1 FROM f UNION ALL
  SELECT run_id, 'accuracy', NULL, NULL, acc, n FROM f UNION ALL
  SELECT run_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f UNION ALL
  SELECT run_id, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n FROM f"""


def _running(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.running_counts(ev.score_counts(_scored(spark, data_dir)))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve per run with collinear interior points dropped."""
    return ev.roc_curve(_running(spark, data_dir))


ROC_CURVE_SQL = f"""
  WITH r AS ({_RUNNING})
  SELECT run_id, NULL::DOUBLE AS threshold, CASE WHEN max(N) > 0 THEN 0.0 END AS fpr,
         CASE WHEN max(P) > 0 THEN 0.0 END AS tpr FROM r GROUP BY run_id
  UNION ALL
  SELECT run_id, score, CASE WHEN N > 0 THEN fp / N END, CASE WHEN P > 0 THEN tp / P END FROM r
  WHERE prev_pos IS NULL OR next_pos IS NULL OR next_pos - pos <> 0 OR next_neg - neg <> 0"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve per run, ties counting one half."""
    return ev.roc_auc(_running(spark, data_dir))


ROC_AUC_SQL = f"""
  WITH r AS ({_RUNNING})
  SELECT run_id, CASE WHEN max(P) > 0 AND max(N) > 0
    THEN sum(neg * (tp - pos / 2.0))::DOUBLE / (max(P)::DOUBLE * max(N)::DOUBLE) END AS roc_auc
  FROM r GROUP BY run_id"""


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall curve per run plus the zero-recall end point."""
    return ev.precision_recall_curve(_running(spark, data_dir))


PRECISION_RECALL_CURVE_SQL = f"""
  WITH r AS ({_RUNNING})
  SELECT DISTINCT run_id, NULL::DOUBLE AS threshold, 0.0 AS recall, 1.0 AS precision FROM r
  UNION ALL
  SELECT run_id, score, CASE WHEN P > 0 THEN tp / P ELSE 1.0 END, tp / (tp + fp) FROM r"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision per run."""
    return ev.average_precision(_running(spark, data_dir))


AVERAGE_PRECISION_SQL = f"""
  WITH r AS ({_RUNNING})
  SELECT run_id, CASE WHEN max(P) > 0 THEN sum((pos / P) * tp / (tp + fp))::DOUBLE END AS average_precision
  FROM r GROUP BY run_id"""


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean binary cross-entropy per run, plain and class-weighted."""
    return ev.log_loss(ev.class_counts(ev.own_counts(_scored(spark, data_dir))))


_LOSS = f"""
  SELECT run_id, label, -(label * ln(p) + (1 - label) * ln(1 - p)) AS loss
  FROM (SELECT run_id, label, least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM ({_SCORED}))"""

LOG_LOSS_SQL = f"""
  SELECT run_id, avg(loss) AS log_loss, sum(CASE WHEN label = 1 THEN 2.0 ELSE 1.0 END * loss) / count(*) AS weighted_log_loss
  FROM ({_LOSS}) GROUP BY run_id"""


def binned_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC on 200 fixed thresholds per run."""
    return ev.binned_auc(_scored(spark, data_dir))


BINNED_AUC_SQL = f"""
  WITH t AS (SELECT i, CASE WHEN i = 0 THEN -1e-7 WHEN i = 199 THEN 1 + 1e-7 ELSE i / 199 END AS th
             FROM range(200) r(i)),
  g AS (SELECT s.run_id, t.i, count(*) FILTER (WHERE s.label = 1 AND s.score > t.th) AS tp,
               count(*) FILTER (WHERE s.label <> 1 AND s.score > t.th) AS fp
        FROM ({_SCORED}) s, t GROUP BY ALL),
  tot AS (SELECT run_id, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label <> 1) AS N
          FROM ({_SCORED}) GROUP BY run_id),
  c AS (SELECT g.run_id, i, fp / N AS fpr, tp / P AS tpr, P, N FROM g JOIN tot USING (run_id))
  SELECT run_id, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(d) END AS binned_auc FROM (
    SELECT run_id, P, N, (fpr - lead(fpr) OVER w) * (tpr + lead(tpr) OVER w) / 2 AS d
    FROM c WINDOW w AS (PARTITION BY run_id ORDER BY i)) GROUP BY run_id"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of class 1 at thresholds 0.05 to 0.95 per run."""
    return ev.threshold_sweep(_scored(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
  WITH t AS (SELECT k / 20 AS threshold FROM range(1, 20) r(k)),
  g AS (SELECT s.run_id, t.threshold, count(*) FILTER (WHERE s.score > t.threshold) AS pp,
               count(*) FILTER (WHERE s.score > t.threshold AND s.label = 1) AS tp,
               count(*) FILTER (WHERE s.label = 1) AS P
        FROM ({_SCORED}) s, t GROUP BY ALL),
  m AS (SELECT run_id, threshold, pp, CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS precision,
               CASE WHEN P = 0 THEN 0.0 ELSE tp / P END AS recall FROM g)
  SELECT run_id, threshold, pp AS predicted_positive, precision, recall,
         CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m"""


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and observed positive rate in ten score bins per run."""
    return ev.calibration_bins(_scored(spark, data_dir))


CALIBRATION_BINS_SQL = f"""
  SELECT run_id, CAST(least(floor(score * 10), 9) AS INTEGER) AS bin, count(*) AS rows, avg(score) AS mean_score,
         avg(label::DOUBLE) AS positive_rate
  FROM ({_SCORED}) GROUP BY ALL"""


def evaluate_runs(scored: DataFrame, out_dir: str | None = None) -> DataFrame:
    """All metrics of every run from one read: the label counts per distinct score.

    The counts are checkpointed once; the confusion cells, the losses, every
    curve and every ranking metric are derived from them. When ``out_dir`` is
    given, the confusion matrix, class report, ROC and PR curves are written
    there, partitioned by run.
    """
    counts = ev.score_counts(scored).checkpoint(eager=True)
    cells = ev.class_counts(counts)
    running = ev.running_counts(counts).checkpoint(eager=True)
    if out_dir:
        for name, table in (("confusion_matrix", ev.confusion_matrix(cells)),
                            ("classification_report", ev.classification_report(cells)),
                            ("roc_curve", ev.roc_curve(running)),
                            ("precision_recall_curve", ev.precision_recall_curve(running))):
            table.write.mode("errorifexists").partitionBy("run_id").parquet(f"{out_dir}/{name}")
    summary = cells.select("run_id", "rows", (F.col("fn") + F.col("tp")).alias("positives"),
                           ((F.col("tn") + F.col("tp")) / F.col("rows")).alias("accuracy"),
                           (F.col("loss_sum") / F.col("rows")).alias("log_loss"))
    return (summary.join(ev.roc_auc(running), "run_id", "left")
            .join(ev.average_precision(running), "run_id", "left")
            .select("run_id", "rows", "positives", "roc_auc", "average_precision", "accuracy", "log_loss"))


def evaluate_scored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored run: ranking quality, accuracy at 0.5 and log loss."""
    return evaluate_runs(_scored(spark, data_dir), new_work_dir(spark, "run_tables"))


EVALUATE_SCORED_RUNS_SQL = f"""
  WITH a AS ({ROC_AUC_SQL}), p AS ({AVERAGE_PRECISION_SQL}), l AS ({LOG_LOSS_SQL}),
  c AS (SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
               (count(*) FILTER (WHERE (score > 0.5) = (label = 1)))::DOUBLE / count(*) AS accuracy
        FROM ({_SCORED}) GROUP BY run_id)
  SELECT c.run_id, rows, positives, roc_auc, average_precision, accuracy, log_loss
  FROM c LEFT JOIN a USING (run_id) LEFT JOIN p USING (run_id) LEFT JOIN l USING (run_id)"""


def _in_production(stage="stage"):
    return F.lower(F.trim(F.col(stage))) == "production"


def current_production_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest Production version per registered model name, with its run and artifacts."""
    versions = read_table(spark, data_dir, "model_versions").where(_in_production())
    best = versions.groupBy("name").agg(F.max_by(F.struct("version", "run_id", "source", "created_at"),
                                                 "version").alias("v"))
    return best.select("name", "v.version", "v.run_id", "v.source", "v.created_at")


CURRENT_PRODUCTION_MODELS_SQL = """
  SELECT name, version, run_id, source, created_at FROM model_versions
  WHERE lower(trim(stage)) = 'production'
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY version DESC) = 1"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs ranked by held-out ROC AUC, with registry and production status."""
    scores = _scores(spark, data_dir).select("run_id", "record_no", "label", "score")
    runs = scores.select("run_id").distinct()
    scored = ev.distinct_scored(scores)
    rows = scored.groupBy("run_id").agg(F.count("*").alias("rows"))
    auc = ev.roc_auc(ev.running_counts(ev.score_counts(scored)))
    registry = read_table(spark, data_dir, "model_versions").groupBy("run_id").agg(
        F.count("*").alias("registrations"),
        F.max(_in_production().cast("int")).alias("_prod"))
    board = (runs.join(rows, "run_id", "left").join(auc, "run_id", "left").join(registry, "run_id", "left")
             .select("run_id", F.coalesce("rows", F.lit(0)).alias("rows"), "roc_auc",
                     F.coalesce("registrations", F.lit(0)).cast("long").alias("registrations"),
                     (F.coalesce("_prod", F.lit(0)) == 1).alias("in_production")))
    # One row per run: the ranking window runs over a small table.
    w = Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("run_id").asc())
    return board.withColumn("position", F.row_number().over(w).cast("int")).select(
        "run_id", "rows", "roc_auc", "position", "registrations", "in_production")


MODEL_LEADERBOARD_SQL = f"""
  WITH a AS ({ROC_AUC_SQL}),
  runs AS (SELECT DISTINCT run_id FROM incident_scores),
  n AS (SELECT run_id, count(*) AS rows FROM ({_SCORED}) GROUP BY run_id),
  reg AS (SELECT run_id, count(*) AS registrations, bool_or(lower(trim(stage)) = 'production') AS prod
          FROM model_versions GROUP BY run_id),
  b AS (SELECT runs.run_id, coalesce(n.rows, 0) AS rows, a.roc_auc, coalesce(reg.registrations, 0) AS registrations,
               coalesce(reg.prod, false) AS in_production
        FROM runs LEFT JOIN n USING (run_id) LEFT JOIN a USING (run_id) LEFT JOIN reg USING (run_id))
  SELECT run_id, rows, roc_auc,
         CAST(row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, run_id) AS INTEGER) AS position,
         registrations, in_production FROM b"""


def scored_risk_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scoring run and area: scored incidents, mean risk and High-risk count.

    Scores (one per run and record) are joined to the latest version of each
    incident for its area; both sides are keyed by record_no, so the join is a
    shuffle on that key and never broadcasts a growing table.
    """
    from sevcast.operators.incidents import latest_versions
    from sevcast.operators.scoring import LEVEL_CUTS
    scored = _scored(spark, data_dir).select("run_id", "record_no", (1.0 - F.col("score")).alias("risk"))
    areas = latest_versions(read_table(spark, data_dir, "incident_records").select("record_no", "exported_at", "area"))
    return (scored.join(areas.select("record_no", "area"), "record_no")
            .groupBy("run_id", "area")
            .agg(F.count("*").alias("incidents"), F.avg("risk").alias("mean_risk"),
                 F.count(F.when(F.col("risk") >= F.lit(LEVEL_CUTS[1]), 1)).alias("high")))


SCORED_RISK_BY_AREA_SQL = f"""
  WITH a AS (SELECT record_no, area FROM incident_records
             QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY exported_at DESC) = 1)
  SELECT s.run_id, a.area, count(*) AS incidents, avg(1 - s.score) AS mean_risk,
         count(*) FILTER (WHERE 1 - s.score >= 2/3) AS high
  FROM ({_SCORED}) s JOIN a USING (record_no) GROUP BY ALL"""
