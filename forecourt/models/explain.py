"""Feature importance for price models. Results have one row per feature."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions import stats
from forecourt.functions.columns import aggregate_columns
from forecourt.models.encoding import Encoding
from forecourt.models.linear import LinearModel
from forecourt.models.store import Model
from forecourt.models.trees import TreeModel
from forecourt.sources.tables import create_literal_df


def feature_scales(df: DataFrame, encoding: Encoding) -> dict[str, float | None]:
    """Return each feature's scale: its sample standard deviation in ``df``, or 1 for indicators."""
    stddevs = aggregate_columns(
        df, encoding.spec.numeric, lambda name: {"spread": stats.std(name)}
    )
    return dict.fromkeys(encoding.feature_names, 1.0) | dict(stddevs.collect())


def linear_importance(model: LinearModel, df: DataFrame) -> DataFrame:
    """Return each coefficient, its direction, and its magnitude times the feature scale in ``df``."""
    scales = feature_scales(df, model.encoding)

    def build_row(feature: str, coefficient: float) -> dict:
        scale = scales[feature]
        return {
            "feature": feature,
            "coefficient": coefficient,
            "intercept": model.intercept,
            "spread": scale,
            "importance": None if scale is None else abs(coefficient) * scale,
            "direction": "raises price" if coefficient >= 0 else "lowers price",
        }

    # The two labels of a binary column tie; round so floating-point noise does not set their order.
    rows = _rank_by_importance(
        map(build_row, model.encoding.feature_names, model.coefficients), decimals=6
    )
    return create_literal_df(
        df.sparkSession,
        rows,
        "feature string, coefficient double, intercept double, spread double, importance double, "
        "direction string, importance_rank int",
    )


def tree_importance(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Return each feature's fraction of the total squared error reduction across all splits."""
    if isinstance(model.ensemble, GBTRegressionModel):
        gains = model.error_removed(spark)
    else:
        gains = model.ensemble.featureImportances.toArray().tolist()
    total_gain = sum(gains) or 1.0
    importances = zip(
        model.encoding.feature_names, (gain / total_gain for gain in gains)
    )
    rows = _rank_by_importance(
        {"feature": feature, "importance": importance}
        for feature, importance in importances
    )
    return create_literal_df(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def feature_importance(model: Model, df: DataFrame) -> DataFrame:
    """Dispatch to ``linear_importance`` or ``tree_importance`` based on the model type."""
    if isinstance(model, LinearModel):
        return linear_importance(model, df)
    return tree_importance(df.sparkSession, model)


def top_features(importance_df: DataFrame, k: int = 10) -> DataFrame:
    return importance_df.filter(F.col("importance_rank") <= k).orderBy(
        "importance_rank"
    )


def _rank_by_importance(
    features: Iterable[dict], decimals: int | None = None
) -> list[tuple]:
    """Sort rows by descending importance (nulls last), then by name, and append their rank."""

    def sort_key(row: dict) -> tuple:
        importance = -1.0 if row["importance"] is None else row["importance"]
        return (
            -(importance if decimals is None else round(importance, decimals)),
            row["feature"],
        )

    return [
        (*row.values(), rank)
        for rank, row in enumerate(sorted(features, key=sort_key), start=1)
    ]
