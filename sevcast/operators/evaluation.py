"""Evaluation of scored runs: exact curves and per-class metrics on Spark.

Input rows are ``(run, label, score)``. Everything is derived from per-score
label counts, so each run is read once. Exact curves need, for every distinct
score, the label counts at or above it (a running sum in descending score
order). A single window ordered over a whole run would run in one task, so
``running_counts`` takes running sums inside score bands of a fixed width and
adds per-band offsets computed on the small table of band totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sevcast.operators.incidents import CLASS_WEIGHTS

RUN = "run_id"

# Probability clipping used by the cross-entropy loss.
LOG_LOSS_EPSILON = 1e-7

# Decision threshold of class predictions: class 1 only when score > 0.5.
DEFAULT_THRESHOLD = 0.5


def predicted_class(score="score", threshold: float = DEFAULT_THRESHOLD) -> Column:
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s.isNull(), F.lit(None)).otherwise((s > F.lit(threshold)).cast("int"))


def argmax_position(arr="level_probs") -> Column:
    """Zero-based position of the largest element; nulls and NaN are ignored; first wins ties."""
    a = F.col(arr) if isinstance(arr, str) else arr
    usable = F.filter(a, lambda x: x.isNotNull() & ~F.isnan(x))
    best = F.array_max(usable)
    return F.when(best.isNull(), F.lit(None)).otherwise((F.array_position(a, best) - 1).cast("int"))


def distinct_scored(scores: DataFrame, keep_null_scores: bool = False) -> DataFrame:
    """Repeated rows once (copies share run and record), null scores left out."""
    deduped = scores.dropDuplicates([RUN, "record_no"])
    return deduped if keep_null_scores else deduped.where(F.col("score").isNotNull())


def score_counts(scored: DataFrame) -> DataFrame:
    """Label counts per run and distinct score (combined map-side)."""
    return scored.groupBy(RUN, "score").agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("pos"),
        F.count(F.when(F.col("label") != 1, 1)).alias("neg"))


# Score bands per unit of log-odds. Probabilities of a network lie close together near 0 and 1, where
# log-odds still spread them. So many bands also spread a run whose scores differ by hundredths only; a run
# has 81,921 of them at most, whatever its size.
BANDS_PER_UNIT = 1024


def score_band(score: Column, per_unit: int = BANDS_PER_UNIT) -> Column:
    """Number of a score's band; a higher score never has a higher number."""
    odds = F.try_divide(score, 1 - score)
    band = F.floor(-F.log(odds) * per_unit)
    last = 40 * per_unit
    return (F.when(score >= 1, F.lit(-last)).when(score <= 0, F.lit(last))
            .otherwise(F.least(F.greatest(band, F.lit(-last)), F.lit(last))).cast("int"))


def running_counts(counts: DataFrame, per_unit: int = BANDS_PER_UNIT) -> DataFrame:
    """Add ``tp`` and ``fp``: label counts with score >= this score, per run.

    Also adds ``prev_pos``/``prev_neg`` and ``next_pos``/``next_neg``, the
    counts at the neighbouring higher and lower distinct scores (null at the
    ends), and the run totals ``P`` and ``N``.
    """
    bucketed = counts.withColumn("_k", score_band(F.col("score"), per_unit))
    in_bucket = Window.partitionBy(RUN, "_k").orderBy(F.col("score").desc())
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = bucketed.select(
        "*",
        F.sum("pos").over(running).alias("_ltp"), F.sum("neg").over(running).alias("_lfp"),
        F.lag("pos").over(in_bucket).alias("_lag_pos"), F.lag("neg").over(in_bucket).alias("_lag_neg"),
        F.lead("pos").over(in_bucket).alias("_lead_pos"), F.lead("neg").over(in_bucket).alias("_lead_neg"))
    # Bucket totals and edge rows: one row per run and non-empty bucket.
    edges = bucketed.groupBy(RUN, "_k").agg(
        F.sum("pos").alias("_bpos"), F.sum("neg").alias("_bneg"),
        F.max_by(F.struct("pos", "neg"), "score").alias("_top"),
        F.min_by(F.struct("pos", "neg"), "score").alias("_bottom"))
    by_k = Window.partitionBy(RUN).orderBy("_k")
    before = by_k.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(RUN)
    offsets = edges.select(
        RUN, "_k",
        F.coalesce(F.sum("_bpos").over(before), F.lit(0)).alias("_opos"),
        F.coalesce(F.sum("_bneg").over(before), F.lit(0)).alias("_oneg"),
        F.lag("_bottom").over(by_k).alias("_above"),
        F.lead("_top").over(by_k).alias("_below"),
        F.sum("_bpos").over(whole).alias("P"), F.sum("_bneg").over(whole).alias("N"))
    joined = local.join(offsets, [RUN, "_k"])
    return joined.select(
        RUN, "score", "pos", "neg",
        (F.col("_opos") + F.col("_ltp")).alias("tp"),
        (F.col("_oneg") + F.col("_lfp")).alias("fp"),
        F.coalesce("_lag_pos", F.col("_above.pos")).alias("prev_pos"),
        F.coalesce("_lag_neg", F.col("_above.neg")).alias("prev_neg"),
        F.coalesce("_lead_pos", F.col("_below.pos")).alias("next_pos"),
        F.coalesce("_lead_neg", F.col("_below.neg")).alias("next_neg"),
        "P", "N")


def roc_auc(running: DataFrame) -> DataFrame:
    """Exact ROC AUC per run; tied scores count one half; null for one class."""
    return running.groupBy(RUN).agg(
        (F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)) /
         (F.first("P").cast("double") * F.first("N"))).alias("_auc"),
        F.first("P").alias("P"), F.first("N").alias("N")) \
        .select(RUN, F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_auc")).alias("roc_auc"))


def average_precision(running: DataFrame) -> DataFrame:
    """Step-wise average precision per run, without interpolation."""
    return running.groupBy(RUN).agg(
        F.sum((F.col("pos") / F.col("P")) * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_ap"),
        F.first("P").alias("P")) \
        .select(RUN, F.when(F.col("P") > 0, F.col("_ap")).alias("average_precision"))


def roc_curve(running: DataFrame) -> DataFrame:
    """Exact ROC points; collinear interior points dropped; a (0, 0) start point added."""
    d2_tp = F.col("next_pos") - F.col("pos")
    d2_fp = F.col("next_neg") - F.col("neg")
    keep = (F.col("prev_pos").isNull() | F.col("next_pos").isNull() | (d2_tp != 0) | (d2_fp != 0))
    points = running.where(keep).select(
        RUN, F.col("score").alias("threshold"),
        F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"))
    starts = running.groupBy(RUN).agg(F.first("P").alias("P"), F.first("N").alias("N")).select(
        RUN, F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return starts.unionByName(points)


def precision_recall_curve(running: DataFrame) -> DataFrame:
    """Exact precision-recall points, one per distinct score, plus the zero-recall end."""
    points = running.select(
        RUN, F.col("score").alias("threshold"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).otherwise(F.lit(1.0)).alias("recall"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"))
    ends = running.select(RUN).distinct().select(
        RUN, F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("recall"), F.lit(1.0).alias("precision"))
    return ends.unionByName(points)


def own_counts(scored: DataFrame) -> DataFrame:
    """Every scored row as its own label count: ``score_counts`` without the shuffle, for sums over a whole run."""
    return scored.select(RUN, "score", (F.col("label") == 1).cast("long").alias("pos"),
                         (F.col("label") != 1).cast("long").alias("neg"))


def class_counts(counts: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per run: the four confusion cells, with loss sums, from label counts per score."""
    pos, neg, raised = F.col("pos"), F.col("neg"), predicted_class("score", threshold)
    p = F.least(F.greatest(F.col("score"), F.lit(LOG_LOSS_EPSILON)), F.lit(1 - LOG_LOSS_EPSILON))
    pos_loss, neg_loss = pos * -F.log(p), neg * -F.log(1 - p)
    return counts.groupBy(RUN).agg(
        F.sum(neg * (1 - raised)).alias("tn"), F.sum(neg * raised).alias("fp"),
        F.sum(pos * (1 - raised)).alias("fn"), F.sum(pos * raised).alias("tp"),
        F.sum(pos_loss + neg_loss).alias("loss_sum"),
        F.sum(CLASS_WEIGHTS[1] * pos_loss + CLASS_WEIGHTS[0] * neg_loss).alias("weighted_loss_sum"),
        F.sum(pos + neg).alias("rows"))


def confusion_matrix(cells: DataFrame) -> DataFrame:
    """Four rows per run, one per (label, predicted), zero cells included."""
    grid = F.array(*[F.struct(F.lit(lab).alias("label"), F.lit(pr).alias("predicted"), F.col(c).alias("rows"))
                     for lab, pr, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return cells.select(RUN, F.explode(grid).alias("c")).select(
        RUN, F.col("c.label").alias("label"), F.col("c.predicted").alias("predicted"), F.col("c.rows").alias("rows"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def classification_report(cells: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means."""
    tn, fp, fn, tp, n = (F.col(c) for c in ("tn", "fp", "fn", "tp", "rows"))
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    per = cells.select(RUN, n.alias("n"), (tn + fp).alias("s0"), (fn + tp).alias("s1"),
                       p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                       _ratio(tn + tp, n).alias("acc"))
    f0 = _ratio(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))
    f1 = _ratio(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))
    per = per.withColumn("f0", f0).withColumn("f1", f1)
    s0, s1, total = F.col("s0"), F.col("s1"), F.col("n")

    def row(name, precision, recall, f1_value, support):
        return F.struct(F.lit(name).alias("row_name"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1_value.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    def weighted(a, b):
        return _ratio(a * s0 + b * s1, total)

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), s0),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), s1),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), total),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, total),
        row("weighted avg", weighted(F.col("p0"), F.col("p1")), weighted(F.col("r0"), F.col("r1")),
            weighted(F.col("f0"), F.col("f1")), total),
    )
    return per.select(RUN, F.explode(rows).alias("r")).select(RUN, "r.*")


def log_loss(cells: DataFrame) -> DataFrame:
    return cells.select(RUN, (F.col("loss_sum") / F.col("rows")).alias("log_loss"),
                        (F.col("weighted_loss_sum") / F.col("rows")).alias("weighted_log_loss"))


# Thresholds of the binned AUC: just below 0, i/199 for i = 1..198, just above 1.
BINNED_AUC_THRESHOLDS = [-1e-7] + [i / 199 for i in range(1, 199)] + [1 + 1e-7]


def binned_auc(scored: DataFrame, thresholds=BINNED_AUC_THRESHOLDS) -> DataFrame:
    """Trapezoid ROC AUC over fixed thresholds (positive when score > threshold).

    Rows are counted per run and per number of thresholds below the score (at
    most len(thresholds) + 1 groups per run); the curve is then computed from
    that small histogram with array functions.
    """
    m = len(thresholds)
    t = F.array(*[F.lit(float(x)) for x in thresholds])
    j = F.size(F.filter(t, lambda x: x < F.col("score")))
    hist = scored.groupBy(RUN, j.alias("j")).agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("pos"),
        F.count(F.when(F.col("label") != 1, 1)).alias("neg"))
    per_run = hist.groupBy(RUN).agg(F.collect_list(F.struct("j", "pos", "neg")).alias("h"))

    def above(i, field):
        return F.aggregate(F.filter("h", lambda e: e["j"] > i), F.lit(0).cast("long"),
                           lambda acc, e: acc + e[field])

    idx = F.sequence(F.lit(0), F.lit(m - 1))
    curves = per_run.select(
        RUN,
        F.transform(idx, lambda i: above(i, "pos")).alias("tp"),
        F.transform(idx, lambda i: above(i, "neg")).alias("fp"),
        F.aggregate("h", F.lit(0).cast("long"), lambda acc, e: acc + e["pos"]).alias("P"),
        F.aggregate("h", F.lit(0).cast("long"), lambda acc, e: acc + e["neg"]).alias("N"))
    steps = F.sequence(F.lit(0), F.lit(m - 2))
    area = F.aggregate(
        steps, F.lit(0.0),
        lambda acc, i: acc + (F.element_at("fp", i + 1) - F.element_at("fp", i + 2)) / F.col("N")
        * (F.element_at("tp", i + 1) + F.element_at("tp", i + 2)) / F.col("P") / 2.0)
    return curves.select(RUN, F.when((F.col("P") > 0) & (F.col("N") > 0), area).alias("binned_auc"))


# Operating-point grid: k/20 for k = 1..19.
SWEEP_THRESHOLDS = [k / 20 for k in range(1, 20)]


def threshold_sweep(scored: DataFrame, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Precision, recall and F1 of class 1 at each threshold, from one aggregation pass."""
    y, s = F.col("label"), F.col("score")
    aggs = [F.count(F.when(y == 1, 1)).alias("P")]
    for i, t in enumerate(thresholds):
        aggs.append(F.count(F.when(s > F.lit(t), 1)).alias(f"pp{i}"))
        aggs.append(F.count(F.when((s > F.lit(t)) & (y == 1), 1)).alias(f"tp{i}"))
    wide = scored.groupBy(RUN).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"pp{i}").alias("pp"), F.col(f"tp{i}").alias("tp"))
                     for i, t in enumerate(thresholds)])
    long = wide.select(RUN, "P", F.explode(rows).alias("r"))
    p = _ratio(F.col("r.tp"), F.col("r.pp"))
    r = _ratio(F.col("r.tp"), F.col("P"))
    return long.select(RUN, F.col("r.threshold").alias("threshold"), F.col("r.pp").alias("predicted_positive"),
                       p.alias("precision"), r.alias("recall")) \
        .withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def calibration_bins(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Mean score against observed positive rate in equal-width score bins."""
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy(RUN, b.alias("bin")).agg(
        F.count("*").alias("rows"), F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("positive_rate"))
