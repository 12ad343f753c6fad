"""Score DataFrames with a fitted model, using a projection or, for tree models, a lookup join."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ROW_ID, any_of, nan_to_null
from forecourt.models.store import Model
from forecourt.operators.evaluation import ACTUAL, PREDICTED, price_band
from forecourt.operators.requests import with_price_label, with_rupee_amount


def score(model: Model, df: DataFrame, output_col: str = PREDICTED) -> DataFrame:
    """Add the unclipped prediction, imputing missing inputs with the values learned in training."""
    return model.transform(nan_to_null(df), output_col)


def holdout_predictions(model: Model, test_df: DataFrame) -> DataFrame:
    """Return the actual and predicted value for each test row."""
    actual = F.col(model.encoding.spec.target).cast("double").alias(ACTUAL)
    return score(model, test_df).select(ROW_ID, actual, PREDICTED)


def estimate(
    model: Model,
    requests_df: DataFrame,
    mae: float | None,
    extrapolation_col: str = "present_price",
) -> DataFrame:
    """Estimate prices for valid requests, with a band of one MAE, display labels and warnings.

    Negative estimates are flagged but not clipped. ``extrapolated`` is true when
    ``extrapolation_col`` exceeds its maximum in the training data.
    """
    price = F.col("estimate")
    train_max = F.lit(model.encoding.maxima[extrapolation_col]).cast("double")
    estimates_df = score(model, requests_df, "estimate").withColumns(
        {
            "status": F.when(price < 0, "negative").otherwise("ok"),
            **price_band(price, F.lit(mae).cast("double")),
            "extrapolated": any_of([F.col(extrapolation_col) > train_max]),
        }
    )
    return with_rupee_amount(with_price_label(estimates_df, "estimate"), "estimate")


def what_if(model: Model, df: DataFrame, overrides: Mapping[str, object]) -> DataFrame:
    """Score each row with and without ``overrides``, and flag whether its estimate increased."""
    baseline_df = score(model, df, "base_estimate").withColumn("_given", F.struct("*"))
    scenario_df = baseline_df.withColumns(
        {name: F.lit(value) for name, value in overrides.items()}
    )
    price_increased = F.col("scenario_estimate") > F.col("base_estimate")
    return score(model, scenario_df, "scenario_estimate").select(
        "_given.*", "scenario_estimate", price_increased.alias("price_rose")
    )


def find_mispriced_sales(
    model: Model, sales_df: DataFrame, mae: float | None
) -> DataFrame:
    """Return the sales whose price differs from the prediction by more than ``mae``."""
    target = model.encoding.spec.target
    residual = F.col("gap")
    return (
        score(model, sales_df)
        .select(
            ROW_ID, target, PREDICTED, (F.col(target) - F.col(PREDICTED)).alias("gap")
        )
        .withColumn("test_mae", F.lit(mae).cast("double"))
        .filter(F.abs(residual) > F.col("test_mae"))
        .withColumn(
            "verdict", F.when(residual > 0, "overpriced").otherwise("underpriced")
        )
    )
