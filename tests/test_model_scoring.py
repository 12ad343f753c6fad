"""Training scores each model as soon as it is fitted and evaluates its trees once per cell."""

from __future__ import annotations

import threading

from forecourt.jobs import train
from forecourt.models import selection, trees
from forecourt.models.scoring import score
from forecourt.models.selection import BOOSTING, LINEAR
from forecourt.models.spec import FeatureSpec
from forecourt.plans import tables
from tests.compare import assert_rows, get_query_plan


def test_boosting_scoring_uses_broadcast_join_and_matches_transform(spark, table):
    train_df = spark.range(200).selectExpr(
        "id AS row_id",
        "id % 11 AS x",
        "string(id % 4) AS kind",
        "x * (id % 4) + randn(1) AS y",
    )
    data = trees.bin_training_data(train_df, FeatureSpec("y", ("x",), ("kind",)))
    model = trees.fit_gradient_boosting(data, rounds=2)
    edge_cases = [
        (1, 2.0, "unseen"),
        (1, 2.0, "unseen"),
        (None, None, None),
        (3, 99.0, "1"),
    ]
    df = table("row_id bigint, x double, kind string", *edge_cases)
    expected = model.ensemble.transform(
        model.binning.with_vector(model.binning.with_cell(df))
    )
    scored = score(model, df)
    assert_rows(scored, expected.drop("_features"), tolerance=0)
    assert "BroadcastHashJoin" in get_query_plan(scored)


def test_fitted_model_is_scored_while_another_is_training(spark, odd_dir, monkeypatch):
    scoring_started = threading.Event()

    def signal_and_predict(*args):
        scoring_started.set()
        return selection.predict_all(*args)

    def wait_and_fit(data):
        assert scoring_started.wait(60)
        return trees.fit_gradient_boosting(data, rounds=1)

    monkeypatch.setattr(train, "predict_all", signal_and_predict)
    monkeypatch.setitem(selection.TREE_LEARNERS, BOOSTING, wait_and_fit)
    trained = tables.workspace_with_features(spark, odd_dir).run(
        "train", models=[LINEAR, BOOSTING]
    )
    assert_rows(
        trained.read(train.COMPARISON).select("model_name"), [(LINEAR,), (BOOSTING,)]
    )
