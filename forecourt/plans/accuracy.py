"""Queries on stored hold-out predictions from earlier training runs. Duplicates are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.columns import ROW_ID
from forecourt.operators import evaluation
from forecourt.operators.evaluation import ABSOLUTE_ERROR, ACTUAL, ERROR, PREDICTED
from forecourt.operators.joins import lookup_join
from forecourt.operators.relationships import scatter_grid
from forecourt.plans import tables
from forecourt.plans.tables import PREDICTIONS, SALES, unpivot_labels_sql
from forecourt.vehicles import CATEGORIES

RUN = ("run_id",)
MODEL = ("model_name",)
RUN_AND_MODEL = ("run_id", "model_name")

METRICS = f"""{PREDICTIONS},
metrics AS (
  SELECT run_id, model_name, count(*) AS pair_count, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
         CASE WHEN min(actual_price) < max(actual_price)
              THEN 1 - avg(e * e) / var_pop(actual_price) END AS r2
  FROM pairs GROUP BY run_id, model_name)"""
_RANKED = f"""{METRICS},
ranked AS (
  SELECT *, row_number() OVER (
              PARTITION BY run_id
              ORDER BY round(r2, 9) DESC NULLS LAST, round(rmse, 9), model_name)::INTEGER
            AS model_rank
  FROM metrics)"""


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = tables.predictions(spark, data_dir)
    return evaluation.regression_metrics(predictions, RUN_AND_MODEL).drop(
        "max_abs_error"
    )


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored prediction with its signed and absolute error."""
    return evaluation.residuals(tables.predictions(spark, data_dir))


RESIDUALS_SQL = f"""WITH {PREDICTIONS}
SELECT * EXCLUDE (e), e AS prediction_error, abs(e) AS absolute_error FROM predictions"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's regression metrics and rank within its run."""
    return evaluation.rank_models(_metrics(spark, data_dir), RUN)


LEADERBOARD_SQL = f"""WITH {_RANKED}
SELECT *, (round(r2, 9) = max(round(r2, 9)) OVER (PARTITION BY run_id)) IS TRUE AS top_r2
FROM ranked"""


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best model and its metrics, ranked by R2 then RMSE as in training."""
    return evaluation.best_model(_metrics(spark, data_dir), RUN)


BEST_MODEL_SQL = (
    f"WITH {_RANKED} SELECT * EXCLUDE (model_rank) FROM ranked WHERE model_rank = 1"
)


def best_model_near_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's model using the analysis rule: lower RMSE breaks a near tie in R2."""
    return evaluation.best_model_near_tie(_metrics(spark, data_dir), RUN)


NEAR_TIE_SQL = f"""WITH {_RANKED}
SELECT a.run_id, a.model_name AS leader, b.model_name AS runner_up,
       (round(a.r2, 9) - round(b.r2, 9) < 0.01 - 1e-12
        AND round(b.rmse, 9) < round(a.rmse, 9)) IS TRUE AS overruled,
       CASE WHEN overruled THEN runner_up ELSE leader END AS chosen_model
FROM ranked a LEFT JOIN ranked b ON a.run_id = b.run_id AND b.model_rank = 2
WHERE a.model_rank = 1"""


def prediction_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize null and negative predictions, price ranges and errors per run and model."""
    return evaluation.prediction_diagnostics(
        tables.predictions(spark, data_dir), RUN_AND_MODEL
    )


DIAGNOSTICS_SQL = f"""WITH {PREDICTIONS}
SELECT run_id, model_name, count(*) AS row_count,
       count(*) - count(predicted_price) AS missing_predictions,
       count(*) FILTER (predicted_price < 0) AS negative_predictions,
       min(actual_price) AS min_actual, max(actual_price) AS max_actual,
       min(predicted_price) AS min_predicted, max(predicted_price) AS max_predicted,
       avg(abs(e)) AS mean_abs_error, max(abs(e)) AS max_abs_error
FROM predictions GROUP BY run_id, model_name"""


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five absolute errors per run and model, with vehicle details if available."""
    predictions = tables.predictions(spark, data_dir)
    top_errors = evaluation.largest_errors(
        predictions, RUN_AND_MODEL, id_column="prediction_id"
    )
    value_cols = (ACTUAL, PREDICTED, ERROR, ABSOLUTE_ERROR)
    top_errors = top_errors.select(
        *RUN_AND_MODEL, "error_rank", "prediction_id", ROW_ID, *value_cols
    )
    vehicles = tables.sales(spark, data_dir).select(ROW_ID, "car_name", "present_price")
    return lookup_join(top_errors, vehicles, ROW_ID)


LARGEST_ERRORS_SQL = f"""WITH {PREDICTIONS}, {SALES}
SELECT run_id, model_name,
       row_number() OVER (
         PARTITION BY run_id, model_name ORDER BY abs(e) DESC, prediction_id)::INTEGER
         AS error_rank,
       prediction_id, row_id, actual_price, predicted_price, e AS prediction_error,
       abs(e) AS absolute_error, car_name, present_price
FROM pairs LEFT JOIN sales USING (row_id) QUALIFY error_rank <= 5"""


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signed errors in 20 equal-width bins per run and model."""
    return evaluation.error_distribution(
        tables.predictions(spark, data_dir), RUN_AND_MODEL
    )


ERROR_HISTOGRAM_SQL = f"""WITH {PREDICTIONS},
bins AS (
  SELECT run_id, model_name, min(e) AS lo, max(e) AS hi,
         unnest(range(if(min(e) < max(e), 20, 1)))::INTEGER AS bin
  FROM pairs GROUP BY run_id, model_name)
SELECT run_id, model_name, bin, lo + bin * (hi - lo) / 20 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 20 AS bin_high,
       count(*) FILTER (lo = hi OR least(19, floor((e - lo) / (hi - lo) * 20)) = bin) AS pair_count
FROM bins JOIN pairs USING (run_id, model_name) GROUP BY run_id, model_name, bin, lo, hi"""


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's bias, MAE and RMSE by fuel, seller type and transmission across runs."""
    predictions = tables.predictions(spark, data_dir)
    sales = tables.sales(spark, data_dir)
    return evaluation.errors_by_category(predictions, sales, CATEGORIES, MODEL)


SEGMENT_ERRORS_SQL = f"""WITH {PREDICTIONS}, {SALES}
SELECT model_name, variable, category, count(*) AS pair_count, avg(e) AS mean_error,
       avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM {unpivot_labels_sql("(FROM pairs JOIN sales USING (row_id))")} GROUP BY ALL"""


def errors_by_price_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prices and errors per model and actual price decile."""
    return evaluation.errors_by_decile(tables.predictions(spark, data_dir), MODEL)


DECILE_ERRORS_SQL = f"""WITH {PREDICTIONS},
placed AS (
  SELECT *, 1 + 10 * (rank() OVER (PARTITION BY model_name ORDER BY actual_price) - 1)
                  // count(*) OVER (PARTITION BY model_name) AS decile
  FROM pairs)
SELECT model_name, decile::INTEGER AS decile, count(*) AS pair_count,
       min(actual_price) AS min_actual, max(actual_price) AS max_actual,
       avg(actual_price) AS mean_actual, avg(predicted_price) AS mean_predicted,
       avg(abs(e)) AS mae, max(abs(e)) AS max_abs_error
FROM placed GROUP BY ALL"""


def actual_vs_predicted_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin predicted versus actual prices into a 2D histogram, using the model as the hue."""
    return scatter_grid(
        tables.predictions(spark, data_dir), {ACTUAL: "model_name"}, PREDICTED
    )


ACTUAL_VS_PREDICTED_SQL = f"""WITH {PREDICTIONS},
points(x_column, x, y, hue) AS (
  SELECT 'actual_price', actual_price, predicted_price, model_name FROM pairs)
{tables.GRID_OF_POINTS}"""


def prediction_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored prediction with its residual and a price band of +/- its model's MAE."""
    banded = evaluation.with_price_bands(
        tables.predictions(spark, data_dir), RUN_AND_MODEL
    )
    return banded.select(
        "prediction_id", PREDICTED, ERROR, "status", "band_low", "band_high"
    )


PRICE_BANDS_SQL = f"""WITH {PREDICTIONS}
SELECT prediction_id, predicted_price, e AS prediction_error,
       CASE WHEN predicted_price IS NULL THEN 'missing' WHEN predicted_price < 0 THEN 'negative'
            WHEN coalesce(mae, 0) = 0 THEN 'no_band' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN greatest(predicted_price - mae, 0) END AS band_low,
       CASE WHEN status = 'ok' THEN predicted_price + mae END AS band_high
FROM (SELECT *, avg(abs(e)) OVER (PARTITION BY run_id, model_name) AS mae FROM predictions)"""


def price_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical coverage of +/- MAE bands and the margins for 80% and 95% coverage."""
    return evaluation.band_coverage(tables.predictions(spark, data_dir), RUN_AND_MODEL)


BAND_COVERAGE_SQL = f"""WITH {METRICS},
placed AS (
  SELECT *, CASE WHEN predicted_price < 0 OR mae <= 0 THEN 'unbanded'
                 WHEN actual_price < greatest(predicted_price - mae, 0) - 1e-9 THEN 'below'
                 WHEN actual_price > predicted_price + mae + 1e-9 THEN 'above'
                 ELSE 'inside' END AS place
  FROM pairs JOIN metrics USING (run_id, model_name))
SELECT run_id, model_name, pair_count, mae,
       count(*) FILTER (place = 'below') AS below_count,
       count(*) FILTER (place = 'inside') AS inside_count,
       count(*) FILTER (place = 'above') AS above_count,
       count(*) FILTER (place = 'unbanded') AS unbanded_count,
       inside_count / nullif(pair_count - unbanded_count, 0) AS coverage,
       list_sort(list(abs(e)))[(80 * pair_count + 99) // 100] AS margin_80,
       list_sort(list(abs(e)))[(95 * pair_count + 99) // 100] AS margin_95
FROM placed GROUP BY run_id, model_name, pair_count, mae"""
