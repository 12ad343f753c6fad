"""Check queries that use the linear model against a brute-force reference fit."""

from __future__ import annotations

import statistics

import pytest

from forecourt.plans import pricing, streams, training
from tests import brute_force
from tests.brute_force import (
    DEFAULTS,
    CATEGORIES,
    NUMERIC_INPUTS,
    UPGRADE_OVERRIDES,
    LeastSquares,
    is_valid,
    non_null_values,
)
from tests.compare import assert_rows

TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def model(odd_dir) -> LeastSquares:
    return LeastSquares(odd_dir)


@pytest.fixture(scope="module")
def valid_requests(odd_dir) -> dict[int, dict]:
    return {
        key: r
        for key, r in brute_force.load_imputed_requests(odd_dir).items()
        if is_valid(r)
    }


def test_edge_case_holdout_contains_label_unseen_in_training(model):
    assert set(non_null_values(model.test, "fuel_type")) - set(
        non_null_values(model.train, "fuel_type")
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_holdout_predictions(spark, request, tables):
    folder = request.getfixturevalue(tables)
    fitted = LeastSquares(folder)
    prices = (
        (row["row_id"], row["selling_price"], fitted.predict(row))
        for row in fitted.test
    )
    expected = [(key, a, p, a - p, abs(a - p)) for key, a, p in prices]
    assert_rows(training.linear_holdout_predictions(spark, folder), expected, TOLERANCE)


def test_feature_importance_and_top_ten_factors(spark, odd_dir, model):
    rows = [
        (name, w, model.intercept, model.spread(name), abs(w) * model.spread(name))
        for name, w in zip(model.names, model.weights)
    ]
    rows.sort(key=lambda row: (-round(row[4], 6), row[0]))
    expected = [
        (*row, "raises price" if row[1] >= 0 else "lowers price", rank)
        for rank, row in enumerate(rows, start=1)
    ]
    assert_rows(training.linear_feature_importance(spark, odd_dir), expected, TOLERANCE)
    assert_rows(training.top_price_factors(spark, odd_dir), expected[:10], TOLERANCE)


def test_split_sensitivity(spark, odd_dir):
    fits = {seed: LeastSquares(odd_dir, seed) for seed in range(42, 47)}
    expected = [
        (seed, len(f.train), len(f.test), f.mae, f.rmse, f.r2)
        for seed, f in fits.items()
    ]
    assert_rows(training.split_sensitivity(spark, odd_dir), expected, TOLERANCE)


def test_analysis_metrics(spark, odd_dir, model):
    metrics = {
        "mae": model.mae,
        "rmse": model.rmse,
        "r2": model.r2,
        "max_abs_error": model.worst,
    }
    expected = [
        ("split", "train_rows", float(len(model.train))),
        ("split", "test_rows", float(len(model.test))),
        *(("accuracy", name, value) for name, value in metrics.items()),
        *(
            ("importance", n, abs(w) * model.spread(n))
            for n, w in zip(model.names, model.weights)
        ),
    ]
    for name in NUMERIC_INPUTS:
        complete_rows = [
            r for r in model.sales if None not in (r[name], r["selling_price"])
        ]
        pearson = statistics.correlation(
            non_null_values(complete_rows, name),
            non_null_values(complete_rows, "selling_price"),
        )
        expected.append(("correlation", name, pearson))
    for name in CATEGORIES:
        for label in set(non_null_values(model.sales, name)):
            prices = non_null_values(
                [r for r in model.sales if r[name] == label], "selling_price"
            )
            mean = statistics.fmean(prices) if prices else None
            expected.append(("mean_price", f"{name}_{label}", mean))
    assert_rows(training.analyze_saved_model(spark, odd_dir), expected, TOLERANCE)


def test_spot_check(spark, odd_dir, model):
    base = model.predict(DEFAULTS)
    upgraded = model.predict(DEFAULTS | UPGRADE_OVERRIDES)
    expected = [("base", base, False, 0), ("dearer", upgraded, True, 0)]
    assert_rows(training.spot_check_saved_model(spark, odd_dir), expected, TOLERANCE)


def test_raw_scoring_imputes_nulls_from_training_data(spark, odd_dir, model):
    requests = {
        row["request_id"]: row for row in brute_force.load(odd_dir, "price_requests")
    }
    expected = [(key, model.predict(row)) for key, row in requests.items()]
    assert_rows(pricing.score_requests(spark, odd_dir), expected, TOLERANCE)


def test_estimates(spark, odd_dir, model):
    max_train_price = max(non_null_values(model.train, "present_price"))

    def expected_response(request: dict) -> tuple:
        if not is_valid(request):
            return "invalid", None, None, None, None
        price = model.predict(request)
        is_extrapolated = request["present_price"] > max_train_price
        if price < 0:
            return "negative", price, None, None, is_extrapolated
        return (
            "ok",
            price,
            max(price - model.mae, 0.0),
            price + model.mae,
            is_extrapolated,
        )

    expected = [
        (key, *expected_response(r))
        for key, r in brute_force.load_imputed_requests(odd_dir).items()
    ]
    assert {row[1] for row in expected} == {"invalid", "negative", "ok"}
    assert_rows(pricing.estimate_prices(spark, odd_dir), expected, TOLERANCE)


def test_streamed_estimates(spark, odd_dir, model, valid_requests):
    expected = [
        (key, model.predict(r), model.predict(r) < 0)
        for key, r in valid_requests.items()
    ]
    assert_rows(streams.stream_price_estimates(spark, odd_dir), expected, TOLERANCE)


def test_what_if(spark, odd_dir, model, valid_requests):
    prices = {
        key: (model.predict(r), model.predict(r | UPGRADE_OVERRIDES))
        for key, r in valid_requests.items()
    }
    expected = [
        (key, base, upgraded, upgraded > base)
        for key, (base, upgraded) in prices.items()
    ]
    assert any(base == upgraded for base, upgraded in prices.values())
    assert_rows(pricing.what_if_upgrade(spark, odd_dir), expected, TOLERANCE)


def test_mispriced_listings(spark, odd_dir, model):
    prices = (
        (r["row_id"], r["selling_price"], model.predict(r))
        for r in model.train + model.test
    )
    expected = [
        (
            key,
            actual,
            predicted,
            actual - predicted,
            model.mae,
            "overpriced" if actual > predicted else "underpriced",
        )
        for key, actual, predicted in prices
        if abs(actual - predicted) > model.mae
    ]
    assert_rows(pricing.screen_mispriced_listings(spark, odd_dir), expected, TOLERANCE)
