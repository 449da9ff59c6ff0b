"""Scoring-run metrics against their DuckDB statements, plus the hand-checked fixture."""

import pytest
from pyspark.sql import functions as F

from sevcast.operators import evaluation as ev
from sevcast.plans import evaluation as jobs
from tests.conftest import assert_same_as_sql

EXACT = [
    ("severity_response", jobs.severity_response, jobs.SEVERITY_RESPONSE_SQL),
    ("threshold_scores", jobs.threshold_scores, jobs.THRESHOLD_SCORES_SQL),
    ("argmax_level", jobs.argmax_level, jobs.ARGMAX_LEVEL_SQL),
    ("confusion_matrix", jobs.confusion_matrix, jobs.CONFUSION_MATRIX_SQL),
    ("classification_report", jobs.classification_report, jobs.CLASSIFICATION_REPORT_SQL),
    ("roc_curve", jobs.roc_curve, jobs.ROC_CURVE_SQL),
    ("roc_auc", jobs.roc_auc, jobs.ROC_AUC_SQL),
    ("precision_recall_curve", jobs.precision_recall_curve, jobs.PRECISION_RECALL_CURVE_SQL),
    ("average_precision", jobs.average_precision, jobs.AVERAGE_PRECISION_SQL),
    ("log_loss", jobs.log_loss, jobs.LOG_LOSS_SQL),
    ("binned_auc", jobs.binned_auc, jobs.BINNED_AUC_SQL),
    ("threshold_sweep", jobs.threshold_sweep, jobs.THRESHOLD_SWEEP_SQL),
    ("calibration_bins", jobs.calibration_bins, jobs.CALIBRATION_BINS_SQL),
    ("evaluate_scored_runs", jobs.evaluate_scored_runs, jobs.EVALUATE_SCORED_RUNS_SQL),
    ("current_production_models", jobs.current_production_models, jobs.CURRENT_PRODUCTION_MODELS_SQL),
    ("model_leaderboard", jobs.model_leaderboard, jobs.MODEL_LEADERBOARD_SQL),
    ("scored_risk_by_area", jobs.scored_risk_by_area, jobs.SCORED_RISK_BY_AREA_SQL),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_as_sql(job(spark, data_dir), data_dir, sql)


FIXTURE = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.6), (0, 0.5), (1, 0.5), (0, 0.3), (0, 0.1)]


@pytest.fixture()
def fixture_scores(spark):
    rows = [("r", i, lab, s) for i, (lab, s) in enumerate(FIXTURE)]
    return spark.createDataFrame(rows, "run_id string, record_no long, label int, score double")


@pytest.mark.parametrize("per_unit", [1, 2, 3, 256])
def test_fixture_curves(fixture_scores, per_unit):
    running = ev.running_counts(ev.score_counts(fixture_scores), per_unit)
    tps = {r.score: (r.tp, r.fp) for r in running.collect()}
    assert tps == {0.9: (1, 0), 0.8: (2, 1), 0.6: (3, 1), 0.5: (4, 2), 0.3: (4, 3), 0.1: (4, 4)}
    assert ev.roc_auc(running).first().roc_auc == pytest.approx(0.8125)
    assert ev.average_precision(running).first().average_precision == pytest.approx(0.770833, abs=1e-6)
    kept = sorted(r.threshold for r in ev.roc_curve(running).collect() if r.threshold is not None)
    assert kept == [0.1, 0.5, 0.6, 0.8, 0.9]


def test_fixture_report(fixture_scores):
    cells = ev.class_counts(ev.own_counts(fixture_scores))
    matrix = {(r.label, r.predicted): r.rows for r in ev.confusion_matrix(cells).collect()}
    assert matrix == {(0, 0): 3, (0, 1): 1, (1, 0): 1, (1, 1): 3}
    for r in ev.classification_report(cells).collect():
        if r.row_name in ("0", "1"):
            assert (r.precision, r.recall, r.f1) == pytest.approx((0.75, 0.75, 0.75))


def test_bands_keep_the_order_of_scores(spark):
    scores = [float("nan"), 1.0, 1 - 1e-16, 0.999, 0.5 + 1e-16, 0.5, 0.25, 1e-9, 5e-324, 0.0]
    rows = spark.createDataFrame([("r", s, 1, 1) for s in scores], "run_id string, score double, pos long, neg long")
    got = ev.running_counts(rows.dropDuplicates(["score"])).orderBy(F.col("score").desc()).collect()
    assert [r.tp for r in got] == list(range(1, len(got) + 1))
    assert got[0].prev_pos is None and got[-1].next_pos is None and all(r.next_neg == 1 for r in got[:-1])


def test_argmax_ignores_null_and_nan(spark):
    df = spark.createDataFrame([([0.2, 0.5, 0.5],), ([None, float("nan"), 0.1],), ([None, None],)],
                               "level_probs array<double>")
    got = [r[0] for r in df.select(ev.argmax_position("level_probs")).collect()]
    assert got == [1, 2, None]


def test_close_scores_spread_over_bands(spark):
    """Scores between 0.50 and 0.51 fall into many bands, and the curve counts stay exact."""
    from sevcast.operators import evaluation as ev
    scored = spark.range(5000).selectExpr("'r' as run_id", "0.5 + id / 500000 as score", "cast(id % 3 = 0 as int) as label")
    bands = scored.groupBy(ev.score_band(F.col("score")).alias("band")).count().collect()
    assert len(bands) > 30 and max(b["count"] for b in bands) < 500
    running = ev.running_counts(ev.score_counts(scored)).orderBy(F.desc("score")).collect()
    tp = fp = 0
    for r in running:
        tp, fp = tp + r.pos, fp + r.neg
        assert (r.tp, r.fp) == (tp, fp)
