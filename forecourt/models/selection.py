"""Fit the candidate models on one train/test split and compare them on its test set."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import alias_columns, union_all
from forecourt.models.encoding import fit_encoding
from forecourt.models.linear import fit_linear
from forecourt.models.scoring import holdout_predictions
from forecourt.models.spec import FeatureSpec
from forecourt.models.split import Split, train_test_split
from forecourt.models.store import Model
from forecourt.models.trees import (
    fit_gradient_boosting,
    fit_random_forest,
    bin_training_data,
)
from forecourt.operators.evaluation import regression_metrics, top_models
from forecourt.runtime import run_concurrently, materialize
from forecourt.sources.tables import create_literal_df

LINEAR = "Linear Regression"
FOREST = "Random Forest"
BOOSTING = "Gradient Boosting"
MODEL_NAMES = (LINEAR, FOREST, BOOSTING)
TREE_LEARNERS = {FOREST: fit_random_forest, BOOSTING: fit_gradient_boosting}

# Hyperparameters for the tree learners, keyed by model name.
Settings = Mapping[str, Mapping[str, Any]]


def fit_models(
    train_df: DataFrame,
    spec: FeatureSpec,
    names: Sequence[str] = MODEL_NAMES,
    bins: Mapping[str, int] | None = None,
    settings: Settings | None = None,
    when_fitted: Callable[[str, Model], None] | None = None,
) -> dict[str, Model]:
    """Fit the named models concurrently. Preprocessing is fitted once and shared.

    The ``when_fitted`` callback receives each name and model as soon as that model is fitted,
    without waiting for slower models.
    """
    if not names or set(names) - set(MODEL_NAMES):
        raise ValueError(f"Choose one or more of: {', '.join(MODEL_NAMES)}.")
    binned = (
        bin_training_data(train_df, spec, bins)
        if set(names) & set(TREE_LEARNERS)
        else None
    )
    encoding = binned.binning.encoding if binned else fit_encoding(train_df, spec)

    def fit(name: str) -> Model:
        if name == LINEAR:
            model = fit_linear(train_df, encoding)
        else:
            model = TREE_LEARNERS[name](binned, **(settings or {}).get(name, {}))
        if when_fitted:
            when_fitted(name, model)
        return model

    models = run_concurrently(
        train_df.sparkSession, *(partial(fit, name) for name in names)
    )
    return dict(zip(names, models, strict=True))


def _split_size_columns(split: Split) -> list:
    sizes = {"train_rows": split.train_rows, "test_rows": split.test_rows}
    return alias_columns(
        {name: F.lit(size).cast("bigint") for name, size in sizes.items()}
    )


def predict_all(models: Mapping[str, Model], test_df: DataFrame) -> DataFrame:
    """Union the ``holdout_predictions`` of all models, adding a ``model_name`` column."""
    return union_all(
        holdout_predictions(model, test_df).withColumn("model_name", F.lit(name))
        for name, model in models.items()
    )


def compare_models(
    models: Mapping[str, Model], split: Split, predictions_df: DataFrame | None = None
) -> DataFrame:
    """Compute each model's MAE, RMSE and R2 on the full test set, and flag one as ``is_best``.

    Pass ``predictions_df`` to reuse an existing ``predict_all`` result.
    """
    predictions_df = (
        predict_all(models, split.test) if predictions_df is None else predictions_df
    )
    ranked_df = top_models(
        regression_metrics(predictions_df, ["model_name"]), len(models)
    )
    is_best = (F.col("model_rank") == 1).alias("is_best")
    return ranked_df.select(
        "model_name", *_split_size_columns(split), "mae", "rmse", "r2", is_best
    )


def split_sensitivity(
    df: DataFrame, spec: FeatureSpec, seeds: Sequence[int]
) -> DataFrame:
    """Refit the encoding and linear model on each seed's split, and return the test metrics."""

    def evaluate_seed(seed: int) -> DataFrame:
        split = train_test_split(df, seed=seed)
        model = fit_linear(split.train, fit_encoding(split.train, spec))
        metrics_df = regression_metrics(holdout_predictions(model, split.test))
        return metrics_df.select(
            F.lit(seed).alias("split_seed"),
            *_split_size_columns(split),
            "mae",
            "rmse",
            "r2",
        )

    return union_all(
        run_concurrently(
            df.sparkSession, *(partial(evaluate_seed, seed) for seed in seeds)
        )
    )


def boosting_curve(
    split: Split, spec: FeatureSpec, bins: Mapping[str, int] | None = None
) -> DataFrame:
    """Fit one gradient boosting model and return its training and test error after each round."""
    binned = bin_training_data(split.train, spec, bins)
    test_df = materialize(split.test)
    model = fit_gradient_boosting(binned)
    train_mse, test_mse, test_mae = run_concurrently(
        split.rows.sparkSession,
        lambda: model.staged_training_errors(binned),
        lambda: model.staged_errors(test_df, "squared"),
        lambda: model.staged_errors(test_df, "absolute"),
    )
    errors = zip(
        map(math.sqrt, train_mse), map(math.sqrt, test_mse), test_mae, strict=True
    )
    return create_literal_df(
        split.rows.sparkSession,
        (
            (n, split.train_rows, split.test_rows, *row)
            for n, row in enumerate(errors, start=1)
        ),
        "round_number int, train_rows bigint, test_rows bigint, "
        "train_rmse double, test_rmse double, test_mae double",
    )
