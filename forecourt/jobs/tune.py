"""Tune tree model hyperparameters on the training set and save the best for training."""

from __future__ import annotations

from forecourt.jobs.train import create_split
from forecourt.models.split import Split
from forecourt.models.tuning import Grid, best_settings, tune_trees
from forecourt.sources.versions import Output
from forecourt.vehicles import PRICE_SPEC, TREE_BINS


def run(out: Output, features: Output, grid: Grid = Grid()) -> None:
    search_hyperparameters(out, create_split(features, PRICE_SPEC), grid)


def search_hyperparameters(out: Output, split: Split, grid: Grid = Grid()) -> None:
    """Write all trials to ``trials`` and the best hyperparameters to the ``settings`` note."""
    trials_df = out.write_csv(
        "trials", tune_trees(split.train, PRICE_SPEC, grid, TREE_BINS)
    )
    out.notes["settings"] = best_settings(trials_df)
