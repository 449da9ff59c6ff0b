"""Metric-log jobs against DuckDB statements and the documented stopping examples."""

import pytest

from sevcast.operators import training_logs as logs
from sevcast.plans import training_logs as jobs
from tests.conftest import assert_same_as_sql

EXACT = [
    ("training_history", jobs.training_history, jobs.TRAINING_HISTORY_SQL),
    ("early_stopping_epoch", jobs.early_stopping_epoch, jobs.EARLY_STOPPING_EPOCH_SQL),
    ("best_checkpoint_epoch", jobs.best_checkpoint_epoch, jobs.BEST_CHECKPOINT_EPOCH_SQL),
    ("run_overview", jobs.run_overview, jobs.RUN_OVERVIEW_SQL),
]


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_as_sql(job(spark, data_dir), data_dir, sql)


def _history(spark, column, values):
    rows = [("r", step, v) for step, v in enumerate(values)]
    return spark.createDataFrame(rows, f"run_id string, step long, {column} double")


def test_stopping_example(spark):
    got = logs.early_stopping(_history(spark, "val_auc", [0.6, 0.7, 0.7, 0.65]), patience=2).first()
    assert (got.stop_step, got.best_auc_step, got.best_val_auc, got.last_step) == (3, 1, 0.7, 3)


def test_stopping_never_reached_and_nan_first(spark):
    got = logs.early_stopping(_history(spark, "val_auc", [float("nan"), 0.5, 0.6]), patience=2).first()
    assert (got.stop_step, got.best_auc_step) == (None, 2)


def test_best_checkpoint_example(spark):
    got = logs.best_checkpoint(_history(spark, "val_loss", [0.7, 0.5, 0.4, 0.4])).first()
    assert (got.best_step, got.best_val_loss) == (2, 0.4)
    none = logs.best_checkpoint(_history(spark, "val_loss", [float("nan")])).first()
    assert (none.best_step, none.best_val_loss) == (None, None)
