"""Scoring jobs load the model they are told to, and never train in its place."""

import pytest
from sevcast.plans import modeling


@pytest.fixture
def no_training(monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("a scoring job started a training")
    monkeypatch.setattr(modeling, "train_model", refuse)


def test_missing_models_give_clear_errors(spark, sf0001, no_training):
    with pytest.raises(FileNotFoundError, match="no saved severity model"):
        modeling.score_incident_table(spark, sf0001, path="/no/such/model")
    with pytest.raises(ValueError, match="choose a saved severity model"):
        modeling.score_incident_table(spark, sf0001)
    with pytest.raises(LookupError, match="no version of unknown"):
        modeling.score_incident_table(spark, sf0001, name="unknown")
