"""Loading a forest is slow, so jobs run model-independent steps concurrently with the load."""

from __future__ import annotations

import threading

import pytest

from forecourt.jobs import analyze, estimate, train
from forecourt.models.selection import FOREST
from forecourt.plans import tables


@pytest.fixture(scope="module")
def workspace(spark, odd_dir):
    trained = tables.workspace_with_features(spark, odd_dir)
    trained.run("train", models=[FOREST], settings={FOREST: {"trees": 2}})
    return trained


def delay_model_load(monkeypatch, job, step: str) -> None:
    """Block the job's model load until the given step has started."""
    step_started = threading.Event()
    original = getattr(job, step)

    def signal_and_run(*args):
        step_started.set()
        return original(*args)

    def wait_and_load(output):
        assert step_started.wait(30)
        return train.saved_model(output)

    monkeypatch.setattr(job, step, signal_and_run)
    monkeypatch.setattr(job, "saved_model", wait_and_load)


def test_market_analysis_runs_while_model_loads(workspace, monkeypatch):
    delay_model_load(monkeypatch, analyze, "category_summary")
    analysis = workspace.run("analyze")
    total_importance = (
        analysis.read(analyze.IMPORTANCE).selectExpr("sum(importance)").first()[0]
    )
    assert total_importance == pytest.approx(1)
    assert FOREST in analysis.read_text(analyze.MODEL_REPORT)


def test_requests_are_validated_while_model_loads(
    spark, odd_dir, workspace, monkeypatch
):
    delay_model_load(monkeypatch, estimate, "validate_requests")
    responses = estimate.build_responses(workspace.run("estimate"))
    request_ids = tables.requests(spark, odd_dir).select("request_id").distinct()
    assert responses.count() == request_ids.count()
