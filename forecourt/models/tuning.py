"""Hyperparameter grid search for the tree models. The test set is never used."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.models.scoring import holdout_predictions
from forecourt.models.selection import BOOSTING, FOREST, Settings
from forecourt.models.spec import FeatureSpec
from forecourt.models.split import SEED, train_test_split
from forecourt.models.trees import (
    BOOSTING_DEPTH,
    BOOSTING_RATE,
    BOOSTING_ROUNDS,
    FOREST_DEPTH,
    FOREST_TREES,
    TreeModel,
    fit_gradient_boosting,
    fit_random_forests,
    bin_training_data,
)
from forecourt.operators.evaluation import regression_metrics
from forecourt.runtime import run_concurrently, materialize
from forecourt.sources.tables import create_literal_df


@dataclass(frozen=True)
class Grid:
    """Hyperparameters to search exhaustively. The default grid includes the training defaults."""

    forest_depths: tuple[int, ...] = (6, 8, FOREST_DEPTH)
    forest_trees: tuple[int, ...] = (60, FOREST_TREES)
    boosting_depths: tuple[int, ...] = (BOOSTING_DEPTH, 5)
    boosting_rates: tuple[float, ...] = (BOOSTING_RATE, 0.3)
    boosting_rounds: tuple[int, ...] = (25, 50, BOOSTING_ROUNDS)


def tune_trees(
    train_df: DataFrame,
    spec: FeatureSpec,
    grid: Grid = Grid(),
    bins: Mapping[str, int] | None = None,
    seed: int = SEED + 1,
) -> DataFrame:
    """Evaluate every combination on a 20% validation split and flag each model's best by RMSE.

    One boosting fit covers all round counts, since a shorter model is a truncated longer one.
    Likewise, the trees are trained once and shared by all forests.
    """
    split = train_test_split(train_df, seed=seed)
    binned = bin_training_data(split.train, spec, bins)
    validation_df = materialize(split.test)

    def evaluate_forest(model: TreeModel, trees: int, depth: int) -> tuple:
        metrics = regression_metrics(holdout_predictions(model, validation_df)).first()
        return FOREST, depth, trees, None, metrics.mae, metrics.rmse

    def run_forest_trials() -> list[tuple]:
        # Run sequentially: each forest uses all cores, and deep forests are memory-intensive.
        sizes = [
            (trees, depth)
            for depth, trees in product(grid.forest_depths, grid.forest_trees)
        ]
        return [
            evaluate_forest(m, *size)
            for m, size in zip(fit_random_forests(binned, sizes), sizes)
        ]

    def run_boosting_trials(depth: int, rate: float) -> list[tuple]:
        model = fit_gradient_boosting(binned, max(grid.boosting_rounds), depth, rate)
        mae, mse = (
            model.staged_errors(validation_df, loss) for loss in ("absolute", "squared")
        )
        return [
            (BOOSTING, depth, rounds, rate, mae[rounds - 1], math.sqrt(mse[rounds - 1]))
            for rounds in grid.boosting_rounds
        ]

    trials = run_concurrently(
        train_df.sparkSession,
        *(
            partial(run_boosting_trials, *params)
            for params in product(grid.boosting_depths, grid.boosting_rates)
        ),
        run_forest_trials,
    )
    results_df = create_literal_df(
        train_df.sparkSession,
        (
            (*row, split.train_rows, split.test_rows)
            for trial in trials
            for row in trial
        ),
        "model_name string, max_depth int, trees int, learning_rate double, validation_mae double, "
        "validation_rmse double, fit_rows bigint, validation_rows bigint",
    )
    rank_window = Window.partitionBy("model_name").orderBy(
        "validation_rmse", "trees", "max_depth", "learning_rate"
    )
    return results_df.withColumn("is_best", F.row_number().over(rank_window) == 1)


def best_settings(results_df: DataFrame) -> Settings:
    """Return the best hyperparameters from ``tune_trees`` in the format ``fit_models`` expects."""
    settings = {}
    for row in results_df.filter("is_best").collect():
        is_boosting = row.model_name == BOOSTING
        params = (
            {"rounds": row.trees, "rate": row.learning_rate}
            if is_boosting
            else {"trees": row.trees}
        )
        settings[row.model_name] = {"depth": row.max_depth, **params}
    return settings
