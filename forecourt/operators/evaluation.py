"""Model evaluation operators. Inputs need ``actual_price`` and ``predicted_price`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions import stats
from forecourt.functions.columns import ROW_ID, any_of, unpivot_categories
from forecourt.operators.distributions import density_curve, histogram
from forecourt.operators.joins import attach_group_stats
from forecourt.operators.ordering import top_k_per_group
from forecourt.operators.quantiles import value_mean, value_ranks

ACTUAL = "actual_price"
PREDICTED = "predicted_price"
ERROR = "prediction_error"
ABSOLUTE_ERROR = "absolute_error"

# Round scores before comparing them so that floating-point summation order cannot break a tie.
_SCORE_DECIMALS = 9
# For the same reason, a price within this tolerance of a band boundary counts as inside the band.
_BAND_SLACK = 1e-9


def residuals(predictions: DataFrame) -> DataFrame:
    """Add the signed error (positive when the model underpredicts) and the absolute error."""
    error = F.col(ACTUAL) - F.col(PREDICTED)
    return predictions.withColumns({ERROR: error, ABSOLUTE_ERROR: F.abs(error)})


def non_null_residuals(predictions: DataFrame) -> DataFrame:
    """Return ``residuals`` for the rows where both prices are non-null."""
    return residuals(
        predictions.filter(F.col(ACTUAL).isNotNull() & F.col(PREDICTED).isNotNull())
    )


def regression_metrics(
    predictions: DataFrame, by: Sequence[str] = (), *extra: Column
) -> DataFrame:
    """Compute MAE, RMSE, R2 and max error per group. R2 is null if all actual prices are equal."""
    mse = F.avg(F.col(ERROR) * F.col(ERROR))
    r2 = 1 - F.try_divide(mse, F.var_pop(ACTUAL))
    return (
        non_null_residuals(predictions)
        .groupBy(*by)
        .agg(
            F.count("*").alias("pair_count"),
            F.avg(ABSOLUTE_ERROR).alias("mae"),
            F.sqrt(mse).alias("rmse"),
            F.when(stats.has_variation(ACTUAL), r2).alias("r2"),
            F.max(ABSOLUTE_ERROR).alias("max_abs_error"),
            *extra,
        )
    )


def _round_score(score: Column | str) -> Column:
    return F.round(score, _SCORE_DECIMALS)


def _model_ranking_order() -> list[Column]:
    return [
        _round_score("r2").desc_nulls_last(),
        _round_score("rmse").asc(),
        F.asc("model_name"),
    ]


def rank_models(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank models (one row each) by highest R2, then lowest RMSE, and flag all with the top R2."""
    window = Window.partitionBy(*by).orderBy(*_model_ranking_order())
    has_top_r2 = _round_score("r2") == F.first(_round_score("r2")).over(window)
    return metrics.withColumns(
        {
            "model_rank": F.row_number().over(window),
            "top_r2": F.coalesce(has_top_r2, F.lit(False)),
        }
    )


def top_models(metrics: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` models in ``rank_models`` order, with their ``model_rank``."""
    return top_k_per_group(metrics, by, _model_ranking_order(), k, "model_rank")


def best_model(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row of the model with the highest R2, breaking ties by lowest RMSE."""
    return top_models(metrics, 1, by).drop("model_rank")


def best_model_near_tie(
    metrics: DataFrame, by: Sequence[str] = (), tolerance: float = 0.01
) -> DataFrame:
    """Select the top model, unless the runner-up has lower RMSE and an R2 gap < ``tolerance``."""

    def model_at_rank(rank: int) -> Column:
        scores = (_round_score(name).alias(name) for name in ("r2", "rmse"))
        return F.max(
            F.when(F.col("model_rank") == rank, F.struct("model_name", *scores))
        )

    top_two = (
        top_models(metrics, 2, by)
        .groupBy(*by)
        .agg(model_at_rank(1).alias("first"), model_at_rank(2).alias("second"))
    )
    is_near_tie = _round_score(F.col("first.r2") - F.col("second.r2")) < tolerance
    prefer_runner_up = any_of(
        [is_near_tie & (F.col("second.rmse") < F.col("first.rmse"))]
    )
    leader = F.col("first.model_name")
    runner_up = F.col("second.model_name")
    return top_two.select(
        *by,
        leader.alias("leader"),
        runner_up.alias("runner_up"),
        prefer_runner_up.alias("overruled"),
        F.when(prefer_runner_up, runner_up).otherwise(leader).alias("chosen_model"),
    )


def prediction_diagnostics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarise null and negative predictions, price ranges, and mean and max absolute error."""
    return (
        residuals(predictions)
        .groupBy(*by)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(PREDICTED).isNull()).alias("missing_predictions"),
            F.count_if(F.col(PREDICTED) < 0).alias("negative_predictions"),
            F.min(ACTUAL).alias("min_actual"),
            F.max(ACTUAL).alias("max_actual"),
            F.min(PREDICTED).alias("min_predicted"),
            F.max(PREDICTED).alias("max_predicted"),
            F.avg(ABSOLUTE_ERROR).alias("mean_abs_error"),
            F.max(ABSOLUTE_ERROR).alias("max_abs_error"),
        )
    )


def largest_errors(
    predictions: DataFrame, by: Sequence[str] = (), k: int = 5, id_column: str = ROW_ID
) -> DataFrame:
    """Return the top ``k`` rows per group by absolute error, breaking ties by lowest id."""
    return top_k_per_group(
        non_null_residuals(predictions),
        by,
        [F.desc(ABSOLUTE_ERROR), id_column],
        k,
        "error_rank",
    )


def error_distribution(
    predictions: DataFrame, by: Sequence[str] = (), bins: int = 20
) -> DataFrame:
    """Compute a histogram of the signed errors for each group."""
    return histogram(
        non_null_residuals(predictions), ERROR, bins, by
    ).withColumnRenamed("row_count", "pair_count")


def error_density(
    predictions: DataFrame, by: Sequence[str] = (), bins: int = 20
) -> DataFrame:
    """Estimate the density curve for ``error_distribution`` from finely binned errors."""
    curve = density_curve(
        non_null_residuals(predictions), ERROR, bins, by, cells_per_bandwidth=64
    )
    return curve.withColumnRenamed("value", "error_value")


def errors_by_category(
    predictions: DataFrame,
    labels_df: DataFrame,
    categories: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute bias, MAE and RMSE per category, joining labels from ``labels_df`` on ``row_id``."""
    # Pre-aggregate by row_id so that a row with many predictions enters the join only once.
    error_sums = (
        non_null_residuals(predictions)
        .groupBy(ROW_ID, *by)
        .agg(
            F.count("*").alias("pairs"),
            F.sum(ERROR).alias("signed"),
            F.sum(ABSOLUTE_ERROR).alias("absolute"),
            F.sum(F.col(ERROR) * F.col(ERROR)).alias("squared"),
        )
    )
    joined = error_sums.join(labels_df.select(ROW_ID, *categories), ROW_ID)
    pair_count = F.sum("pairs")
    return (
        unpivot_categories(joined, categories, *error_sums.columns)
        .groupBy(*by, "variable", "category")
        .agg(
            pair_count.alias("pair_count"),
            (F.sum("signed") / pair_count).alias("mean_error"),
            (F.sum("absolute") / pair_count).alias("mae"),
            F.sqrt(F.sum("squared") / pair_count).alias("rmse"),
        )
    )


def errors_by_decile(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarise prices and errors per exact decile of actual price. Equal prices share a decile."""
    ranks = value_ranks(
        non_null_residuals(predictions),
        by,
        ACTUAL,
        F.sum(PREDICTED).alias("predicted"),
        F.sum(ABSOLUTE_ERROR).alias("absolute"),
        F.max(ABSOLUTE_ERROR).alias("worst"),
    )
    decile = F.expr("1 + 10 * before div total").cast("int").alias("decile")
    pair_count = F.sum("n")
    return ranks.groupBy(*by, decile).agg(
        pair_count.alias("pair_count"),
        F.min("value").alias("min_actual"),
        F.max("value").alias("max_actual"),
        value_mean().alias("mean_actual"),
        (F.sum("predicted") / pair_count).alias("mean_predicted"),
        (F.sum("absolute") / pair_count).alias("mae"),
        F.max("worst").alias("max_abs_error"),
    )


def price_band(prediction: Column, mae: Column) -> dict[str, Column]:
    """Return ``band_low`` and ``band_high``: the prediction +/- MAE, clipped at zero.

    Both bounds are null unless the prediction is non-negative and the MAE is positive.
    """
    has_band = (prediction >= 0) & (mae > 0)
    return {
        "band_low": F.when(has_band, F.greatest(prediction - mae, F.lit(0.0))),
        "band_high": F.when(has_band, prediction + mae),
    }


def with_price_bands(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add residuals, a status and a price band based on the group's MAE to each prediction."""
    errors = residuals(predictions)
    group_stats = errors.groupBy(*by).agg(
        F.count("*").alias("_size"), F.avg(ABSOLUTE_ERROR).alias("_mae")
    )
    prediction, mae = F.col(PREDICTED), F.col("_mae")
    status = (
        F.when(prediction.isNull(), "missing")
        .when(prediction < 0, "negative")
        .when(mae > 0, "ok")
        .otherwise("no_band")
    )
    return (
        attach_group_stats(errors, group_stats, by, "_size")
        .withColumns({"status": status, **price_band(prediction, mae)})
        .drop("_size", "_mae")
    )


def band_coverage(
    predictions: DataFrame,
    by: Sequence[str] = (),
    percentiles: Sequence[int] = (80, 95),
) -> DataFrame:
    """Compute how often the actual price falls within its ``price_band``, per group.

    Each ``margin_<p>`` is the smallest absolute error that covers at least p percent of the pairs.
    """
    errors = non_null_residuals(predictions)
    group_stats = errors.groupBy(*by).agg(
        F.count("*").alias("pair_count"), F.avg(ABSOLUTE_ERROR).alias("mae")
    )
    low, high = price_band(F.col(PREDICTED), F.col("mae")).values()
    below = F.col(ACTUAL) < low - _BAND_SLACK
    above = F.col(ACTUAL) > high + _BAND_SLACK
    buckets = {
        "below": below,
        "inside": ~below & ~above,
        "above": above,
        "unbanded": low.isNull(),
    }
    ranks = value_ranks(
        attach_group_stats(errors, group_stats, by, "pair_count"),
        by,
        ABSOLUTE_ERROR,
        F.max("mae").alias("mae"),
        *(F.count_if(condition).alias(bucket) for bucket, condition in buckets.items()),
    )

    def margin_at(percentile: int) -> Column:
        within_percentile = F.col("before") * 100 < F.col("total") * percentile
        return F.max(F.when(within_percentile, F.col("value"))).alias(
            f"margin_{percentile}"
        )

    return ranks.groupBy(*by).agg(
        F.sum("n").alias("pair_count"),
        F.max("mae").alias("mae"),
        *(F.sum(bucket).alias(f"{bucket}_count") for bucket in buckets),
        F.try_divide(F.sum("inside"), F.sum("n") - F.sum("unbanded")).alias("coverage"),
        *map(margin_at, percentiles),
    )
