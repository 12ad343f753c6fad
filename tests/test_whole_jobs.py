"""End-to-end tests for the training queries, using full-size ensembles."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from forecourt.models import trees
from forecourt.models.selection import BOOSTING, FOREST, LINEAR
from forecourt.plans import training
from tests import brute_force


@pytest.fixture(scope="module")
def baseline(data_dir) -> brute_force.LeastSquares:
    return brute_force.LeastSquares(data_dir)


@pytest.fixture(scope="module")
def rows_of(spark, data_dir):
    """Collect the query results concurrently, since boosting alone leaves most cores idle."""
    queries = (
        training.tune_tree_models,
        training.run_all_stages,
        training.insight_report_text,
        training.train_and_select_model,
    )
    with ThreadPoolExecutor(2) as pool:
        futures = {
            q: pool.submit(lambda q=q: q(spark, data_dir).collect()) for q in queries
        }
    return lambda query: futures[query].result()


def test_selects_best_of_three_models_and_tree_models_halve_mean_baseline_mae(
    rows_of, baseline
):
    rows = {row.model_name: row for row in rows_of(training.train_and_select_model)}
    expected = (
        len(baseline.train),
        len(baseline.test),
        baseline.mae,
        baseline.rmse,
        baseline.r2,
    )
    assert len(rows) == 3 and rows[LINEAR][1:6] == pytest.approx(expected)
    assert max(rows[FOREST].mae, rows[BOOSTING].mae) < baseline.mae_of_mean / 2
    assert [row for row in rows.values() if row.is_best] == [
        max(rows.values(), key=lambda r: r.r2)
    ]


def test_tuning_includes_defaults_and_selects_equal_or_lower_rmse(rows_of, baseline):
    trials = {row[:4]: row for row in rows_of(training.tune_tree_models)}
    for default_params in (
        (FOREST, trees.FOREST_DEPTH, 300, None),
        (BOOSTING, trees.BOOSTING_DEPTH, 100, 0.1),
    ):
        (best,) = (
            t
            for t in trials.values()
            if t.is_best and t.model_name == default_params[0]
        )
        assert best.validation_rmse <= trials[default_params].validation_rmse
        assert best.fit_rows + best.validation_rows == len(baseline.train)


def test_report_includes_metrics_for_all_models(rows_of):
    lines = [row.line_text for row in rows_of(training.insight_report_text)]
    for row in rows_of(training.train_and_select_model):
        assert any(
            line.startswith(f"- {row.model_name}: R2 {row.r2:.4f},") for line in lines
        )
        assert row.is_best == (
            f"- {row.model_name}, by highest R2 and then lowest RMSE." in lines
        )


def test_full_pipeline_outputs_expected_row_counts(rows_of, baseline, data_dir):
    row_counts = dict(rows_of(training.run_all_stages))
    is_valid = list(
        map(brute_force.is_valid, brute_force.load_imputed_requests(data_dir).values())
    )
    category_values = (
        set(brute_force.non_null_values(baseline.sales, col))
        for col in brute_force.CATEGORIES
    )
    assert row_counts == {
        "feature_table": len(baseline.sales),
        "model_comparison": 3,
        "test_predictions": len(baseline.test),
        "feature_importance": len(baseline.names),
        "category_prices": sum(map(len, category_values)),
        "rejected_requests": is_valid.count(False),
        "price_estimates": is_valid.count(True),
    }
