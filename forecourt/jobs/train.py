"""Train the price models on one split, compare them on held-out sales and save the best."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import nan_to_null, union_all
from forecourt.jobs.features import read_features
from forecourt.models.explain import tree_importance
from forecourt.models.selection import (
    MODEL_NAMES,
    Settings,
    compare_models,
    fit_models,
    predict_all,
)
from forecourt.models.spec import FeatureSpec, select_features
from forecourt.models.split import SEED, Split, train_test_split
from forecourt.models.store import Model, load_model, load_spec, save_model
from forecourt.models.trees import TreeModel
from forecourt.operators.evaluation import prediction_diagnostics
from forecourt.runtime import run_concurrently, materialize
from forecourt.sources.versions import Output
from forecourt.vehicles import PRICE_SPEC, TREE_BINS

COMPARISON = "model_comparison"
PREDICTIONS = "test_predictions"
MODEL = "model"
_SPLIT = "split"


def run(
    out: Output,
    features: Output,
    models: Sequence[str] = MODEL_NAMES,
    settings: Settings | None = None,
    spec: FeatureSpec = PRICE_SPEC,
) -> None:
    """Train the models and save the best without refitting, so its stored metrics stay valid."""
    split = save_split(out, create_split(features, spec))
    scored_dfs = {}

    # Score each model once fitted, using the cores left idle by boosting's many small iterations.
    def predict(name: str, model: Model) -> None:
        scored_dfs[name] = materialize(predict_all({name: model}, split.test))

    fitted_models = fit_models(
        split.train, spec, models, TREE_BINS, settings, when_fitted=predict
    )
    save_best_model(
        out, fitted_models, split, union_all(scored_dfs[name] for name in fitted_models)
    )


def create_split(features: Output, spec: FeatureSpec) -> Split:
    return train_test_split(select_features(read_features(features), spec))


def save_split(out: Output, split: Split) -> Split:
    return split.stored(f"{out.path}/{_SPLIT}")


def load_split(train: Output) -> Split:
    """Load the train/test split used to fit and evaluate the saved model."""
    return Split.from_column(train.spark.read.parquet(train.locate(_SPLIT)))


def save_best_model(
    out: Output,
    fitted_models: Mapping[str, Model],
    split: Split,
    scored_df: DataFrame | None = None,
) -> None:
    """Save the model comparison, the best model and its test predictions.

    Pass ``scored_df`` if the result of ``predict_all`` is already materialized.
    """
    scored_df = (
        materialize(predict_all(fitted_models, split.test))
        if scored_df is None
        else scored_df
    )
    comparison_df = out.write_csv(
        COMPARISON, compare_models(fitted_models, split, scored_df)
    )
    best_name = comparison_df.filter("is_best").first().model_name
    best_model = fitted_models[best_name]
    depths = {
        n: m.ensemble.getMaxDepth()
        for n, m in fitted_models.items()
        if isinstance(m, TreeModel)
    }
    out.notes.update(best_model=best_name, seed=SEED, depth_limits=depths)

    def write_predictions() -> None:
        best_scored_df = scored_df.filter(F.col("model_name") == best_name).drop(
            "model_name"
        )
        predictions_df = out.write_csv(PREDICTIONS, best_scored_df)
        diagnostics_df = prediction_diagnostics(nan_to_null(predictions_df))
        checks_df = out.write_csv("prediction_checks", diagnostics_df)
        if not checks_df.filter(F.col("missing_predictions") > 0).isEmpty():
            raise ValueError(f"{best_name} gave test predictions that are not numbers.")

    run_concurrently(
        out.spark,
        write_predictions,
        lambda: save_model(out.spark, best_model, f"{out.path}/{MODEL}"),
    )
    if isinstance(best_model, TreeModel):
        out.write_csv("feature_importance", tree_importance(out.spark, best_model))


def saved_model(train: Output) -> Model:
    return load_model(train.spark, train.locate(MODEL))


def load_saved_spec(train: Output) -> FeatureSpec:
    return load_spec(train.spark, train.locate(MODEL))


def read_test_mae(train: Output) -> float | None:
    """Return the saved model's test MAE, or None if the comparison table is missing."""
    if not train.has(COMPARISON):
        return None
    return train.read(COMPARISON).filter("is_best").agg(F.max("mae")).first()[0]
