"""Queries that validate, format and score price requests. Redelivered requests are deduplicated."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.jobs import estimate
from forecourt.models import encoding, scoring
from forecourt.models.selection import LINEAR
from forecourt.operators import drift, requests, segments
from forecourt.operators.evaluation import PREDICTED, regression_metrics
from forecourt.operators.requests import REQUEST_ID
from forecourt.plans import tables
from forecourt.plans.tables import FEATURES, REQUESTS, SPLIT, unpivot_numeric_sql
from forecourt.plans.training import KNOWN_LABELS, fill_value_sql, known_labels_sql
from forecourt.runtime import materialize
from forecourt.vehicles import (
    CATEGORIES,
    FORM_LABELS,
    FORM_LIMITS,
    NUMERIC_INPUTS,
    PRICE,
    PRICE_SPEC,
    UPGRADE_OVERRIDES,
)

_VALIDATED = f"""{REQUESTS},
completed AS (
  SELECT request_id, coalesce(present_price, 6) AS present_price,
         coalesce(driven_kms, 30000) AS driven_kms, coalesce(owners, 0) AS owners,
         coalesce(car_age, 5) AS car_age, coalesce(fuel_type, 'Petrol') AS fuel_type,
         coalesce(selling_type, 'Dealer') AS selling_type,
         coalesce(transmission, 'Manual') AS transmission,
         {" + ".join(f"({name} IS NULL)::INTEGER" for name in PRICE_SPEC.inputs)} AS defaults_used
  FROM requests),
validated AS (
  SELECT *, present_price <= 0 AS bad_price,
         least(driven_kms, owners, car_age) < 0 AS negative_detail,
         NOT (bad_price OR negative_detail) AS is_valid
  FROM completed)"""


def _distinct_requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return tables.requests(spark, data_dir).select(REQUEST_ID, *columns).distinct()


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing inputs with the form's defaults and flag invalid requests, with reasons."""
    return requests.validate_requests(tables.requests(spark, data_dir))


VALIDATED_REQUESTS_SQL = f"WITH {_VALIDATED} SELECT * FROM validated"


def request_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request inputs outside the form's allowed ranges or categories."""
    return requests.check_input_domain(
        tables.requests(spark, data_dir), FORM_LIMITS, FORM_LABELS
    )


DOMAIN_VIOLATIONS_SQL = f"""WITH {REQUESTS},
findings AS (
  SELECT request_id,
         if(present_price < 0.5, 'too_low', if(present_price > 300, 'too_high', NULL))
           AS present_price,
         if(driven_kms < 0, 'too_low', if(driven_kms > 300000, 'too_high', NULL)) AS driven_kms,
         if(owners < 0, 'too_low', if(owners > 3, 'too_high', NULL)) AS owners,
         if(car_age < 0, 'too_low', if(car_age > 30, 'too_high', NULL)) AS car_age,
         if(fuel_type NOT IN ('Petrol', 'Diesel', 'CNG'), 'unknown_label', NULL) AS fuel_type,
         if(selling_type NOT IN ('Dealer', 'Individual'), 'unknown_label', NULL) AS selling_type,
         if(transmission NOT IN ('Manual', 'Automatic'), 'unknown_label', NULL) AS transmission
  FROM requests)
SELECT * FROM findings UNPIVOT (violation FOR input_name IN ({", ".join(PRICE_SPEC.inputs)}))"""


def flag_extrapolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request inputs above the training maximum, where the model would extrapolate."""
    maxima = encoding.training_maxima(tables.split(spark, data_dir).train, PRICE_SPEC)
    return requests.flag_extrapolation(tables.requests(spark, data_dir), maxima)


EXTRAPOLATION_SQL = f"""WITH {SPLIT}, {REQUESTS},
asked AS (FROM {unpivot_numeric_sql("requests", ", ".join(NUMERIC_INPUTS), keep=REQUEST_ID)}),
maxima AS (
  SELECT column_name, max(v) AS training_max
  FROM {unpivot_numeric_sql("train", ", ".join(NUMERIC_INPUTS))} GROUP BY column_name)
SELECT kept AS request_id, column_name AS input_name, v AS input_value, training_max
FROM asked JOIN maxima USING (column_name) WHERE v > training_max"""


def request_display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request's price (in lakh or crore, and in rupees), mileage and age as text."""
    cols = ("present_price", "driven_kms", "car_age")
    return requests.with_listing_labels(
        _distinct_requests(spark, data_dir, *cols)
    ).drop(*cols)


DISPLAY_LABELS_SQL = rf"""WITH {REQUESTS},
amounts AS (
  SELECT *, present_price AS p, try_cast(printf('%.0f', p * 100000) AS BIGINT) AS rupees,
         reverse(abs(rupees)::VARCHAR) AS backwards
  FROM requests)
SELECT request_id,
       if(p >= 100, printf('₹%.2f Crore', p / 100), printf('₹%.2f Lakh', p)) AS price_label, rupees,
       '₹' || if(rupees < 0, '-', '')
           || reverse(backwards[:3] || regexp_replace(backwards[4:], '(\d\d?)', ',\1', 'g'))
         AS rupee_label,
       format('{{:,}} km', driven_kms) AS kms_label, car_age || ' years' AS age_label
FROM amounts"""

_FLAGS = {
    "fuel_type": "fuel_flags",
    "selling_type": "seller_flags",
    "transmission": "transmission_flags",
}


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode requests using the training categories. Unseen values encode as all zeros."""
    categorical_spec = replace(PRICE_SPEC, numeric=())
    encoder = encoding.fit_encoding(
        tables.split(spark, data_dir).train, categorical_spec
    )
    encoded_df = encoding.one_hot_encode(
        _distinct_requests(spark, data_dir, *CATEGORIES), encoder
    )
    flag_cols = (F.col(f"{name}_flags").alias(alias) for name, alias in _FLAGS.items())
    return encoded_df.select(REQUEST_ID, *flag_cols)


_INDICATORS = ", ".join(
    f"""coalesce((SELECT string_agg(if(label = coalesce({name}, {fill_value_sql(name)}), '1', '0'),
                                    '' ORDER BY label)
                  FROM (SELECT unnest({known_labels_sql(name)}) AS label)), '') AS {alias}"""
    for name, alias in _FLAGS.items()
)
ENCODED_REQUESTS_SQL = f"""WITH {KNOWN_LABELS}, {REQUESTS}
SELECT request_id, {_INDICATORS} FROM requests"""


def request_support_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare request and sales counts per segment to show where training data is sparse."""
    valid_df = requests.valid_requests(tables.requests(spark, data_dir))
    features_df = tables.features(spark, data_dir)
    return segments.segment_support(
        valid_df, features_df, [*CATEGORIES, "owners"], PRICE
    )


SEGMENT_SUPPORT_SQL = f"""WITH {FEATURES}, {_VALIDATED},
demand AS (
  SELECT fuel_type, selling_type, transmission, owners, count(*) AS request_count
  FROM validated WHERE is_valid GROUP BY ALL)
SELECT demand.*, count(selling_price) AS listing_count, avg(selling_price) AS mean_price
FROM demand LEFT JOIN features USING (fuel_type, selling_type, transmission, owners) GROUP BY ALL"""


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's raw prediction for each request, imputing nulls as in training."""
    model = tables.linear_model(tables.split(spark, data_dir))
    requests_df = _distinct_requests(spark, data_dir, *PRICE_SPEC.inputs)
    return scoring.score(model, requests_df).select(REQUEST_ID, PREDICTED)


def estimate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the linear model, run the estimation job and return a response per request."""
    workspace = tables.workspace_with_features(spark, data_dir)
    workspace.run("train", models=[LINEAR])
    return estimate.build_responses(workspace.run("estimate"))


def what_if_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request as submitted and as a higher-priced diesel automatic."""
    model = tables.linear_model(tables.split(spark, data_dir))
    valid_df = requests.valid_requests(tables.requests(spark, data_dir))
    return scoring.what_if(model, valid_df, UPGRADE_OVERRIDES).drop(*PRICE_SPEC.inputs)


def screen_mispriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose absolute residual exceeds the linear model's holdout MAE."""
    split = tables.split(spark, data_dir)
    model = tables.linear_model(split)
    metrics = regression_metrics(scoring.holdout_predictions(model, split.test)).first()
    return scoring.find_mispriced_sales(model, split.rows, metrics.mae)


def monitor_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the weekly drift of each request feature from its training distribution."""
    request_date = F.col("requested_at").cast("date")
    week_start = F.date_sub(request_date, F.weekday(request_date)).alias("week_start")
    weekly_df = tables.requests(spark, data_dir).select(
        REQUEST_ID, week_start, *PRICE_SPEC.inputs
    )
    train_df = tables.split(spark, data_dir).train
    return drift.input_drift(
        materialize(weekly_df.distinct()), train_df, PRICE_SPEC, "week_start"
    )


def _drift_sql(name: str) -> str:
    cumulative_window = f"OVER (PARTITION BY week_start ORDER BY {name})"
    is_numeric = name in NUMERIC_INPUTS
    return f"""
SELECT week_start, '{name}' AS input_name, any_value(r)::BIGINT AS request_values,
       any_value(t)::BIGINT AS training_values,
       {"max(abs(gap))" if is_numeric else "sum(abs(gap)) / 2"} AS drift
FROM (SELECT *, {f"sum(step) {cumulative_window}" if is_numeric else "step"} AS gap
      FROM (SELECT *, sum(asked) OVER w AS r, sum(known) OVER w AS t,
                   asked / nullif(r, 0) - known / nullif(t, 0) AS step
            FROM (SELECT week_start, {name}, count({name}) FILTER (row_id IS NULL) AS asked,
                         count({name}) FILTER (row_id IS NOT NULL) AS known
                  FROM both_sides GROUP BY ALL)
            WINDOW w AS (PARTITION BY week_start)))
GROUP BY week_start"""


REQUEST_DRIFT_SQL = f"""WITH {SPLIT}, {REQUESTS},
weekly AS (SELECT *, date_trunc('week', requested_at)::DATE AS week_start FROM requests),
both_sides AS (
  FROM weekly UNION ALL BY NAME
  SELECT *, unnest((SELECT list(DISTINCT week_start) FROM weekly)) AS week_start FROM train)
{" UNION ALL ".join(map(_drift_sql, PRICE_SPEC.inputs))}"""
