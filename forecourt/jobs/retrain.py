"""Retrain the linear model on the current sales and promote it if it beats the saved model."""

from __future__ import annotations

from forecourt.functions.columns import ROW_ID
from forecourt.jobs.train import (
    MODEL,
    create_split,
    saved_model,
    load_split,
    save_best_model,
    save_split,
)
from forecourt.models.selection import LINEAR, fit_models, predict_all
from forecourt.models.store import save_model
from forecourt.operators.evaluation import regression_metrics
from forecourt.runtime import materialize
from forecourt.sources.tables import create_literal_df
from forecourt.sources.versions import Output

CURRENT, RETRAINED = "current", "retrained"

# Round RMSE so that floating-point noise from summation order cannot trigger a promotion.
_DECIMALS = 9
_COMPARISON_SCHEMA = (
    "model_role string, train_rows bigint, test_rows bigint, "
    "mae double, rmse double, r2 double, is_serving boolean"
)


def run(out: Output, features: Output, train: Output) -> None:
    """Retrain, then evaluate both models on new test rows the saved model was not trained on.

    The new model is selected only if its RMSE is lower. On a tie, or if there are no such rows,
    the saved model is kept. Writes the new model, the ``comparison`` table and the ``promoted``
    note, but does not replace the saved model.
    """
    current_model = saved_model(train)
    previous_split = load_split(train)
    spec = current_model.encoding.spec
    split = save_split(out, create_split(features, spec))
    retrained_model = fit_models(split.train, spec, [LINEAR])[LINEAR]
    save_model(out.spark, retrained_model, f"{out.path}/{MODEL}")

    holdout_df = materialize(
        split.test.join(previous_split.train.select(ROW_ID), ROW_ID, "left_anti")
    )
    scored_df = predict_all(
        {CURRENT: current_model, RETRAINED: retrained_model}, holdout_df
    )
    metrics = {
        row.model_name: (row.pair_count, row.mae, row.rmse, row.r2)
        for row in regression_metrics(scored_df, ["model_name"]).collect()
    }
    rmse_by_role = {
        role: round(rmse, _DECIMALS) for role, (_, _, rmse, _) in metrics.items()
    }
    serving_role = (
        RETRAINED
        if rmse_by_role and rmse_by_role[RETRAINED] < rmse_by_role[CURRENT]
        else CURRENT
    )
    rows = (
        (
            role,
            model_split.train_rows,
            *metrics.get(role, (0, None, None, None)),
            role == serving_role,
        )
        for role, model_split in {CURRENT: previous_split, RETRAINED: split}.items()
    )
    out.write_csv("comparison", create_literal_df(out.spark, rows, _COMPARISON_SCHEMA))
    out.notes["promoted"] = serving_role == RETRAINED


def promote_model(out: Output, retrain_output: Output) -> None:
    """Save the retrained model as a training output, including its preprocessing and metrics."""
    save_best_model(
        out,
        {LINEAR: saved_model(retrain_output)},
        save_split(out, load_split(retrain_output)),
    )
