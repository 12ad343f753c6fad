"""Normalization, validation and display formatting for price estimate requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import money
from forecourt.functions.columns import (
    any_of,
    alias_columns,
    explode_records,
    unpivot_columns,
)
from forecourt.vehicles import PRICE_SPEC, REQUEST_DEFAULTS, REQUEST_SCHEMA

REQUEST_ID = "request_id"


def conform_requests(
    df: DataFrame, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select the request ID and the seven inputs, cast and ordered to match ``REQUEST_SCHEMA``.

    Missing input columns are treated as null. Nulls are filled from ``defaults`` when provided,
    and ``defaults_used`` counts the inputs filled in each row.
    """
    defaults = defaults or {}
    typed_inputs = {
        f.name: (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(
            f.dataType
        )
        for f in REQUEST_SCHEMA
        if f.name != REQUEST_ID
    }
    filled_inputs = {
        name: F.coalesce(value, F.lit(defaults.get(name)))
        for name, value in typed_inputs.items()
    }
    default_count = sum(
        (typed_inputs[name].isNull().cast("int") for name in defaults), F.lit(0)
    )
    return df.select(
        REQUEST_ID, *alias_columns(filled_inputs), default_count.alias("defaults_used")
    )


def rejection_reasons() -> dict[str, Column]:
    """Return a predicate per rejection reason. Both can apply; null inputs trigger neither."""
    non_negative_cols = ("driven_kms", "owners", "car_age")
    return {
        "bad_price": any_of([F.col("present_price") <= 0]),
        "negative_detail": any_of(F.col(name) < 0 for name in non_negative_cols),
    }


def validate_requests(df: DataFrame) -> DataFrame:
    """Apply the form defaults, deduplicate requests, and add ``is_valid`` and rejection flags.

    Redelivered requests are exact duplicates, so ``distinct`` leaves one row per request.
    """
    reasons = rejection_reasons()
    requests = conform_requests(df, REQUEST_DEFAULTS).distinct()
    return requests.withColumns({**reasons, "is_valid": ~any_of(reasons.values())})


def valid_requests(df: DataFrame) -> DataFrame:
    """Return the requests that are valid for scoring, with defaults applied."""
    return (
        validate_requests(df).filter("is_valid").select(REQUEST_ID, *PRICE_SPEC.inputs)
    )


def check_input_domain(
    df: DataFrame,
    bounds: Mapping[str, tuple[float, float]],
    labels: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return one row per request and input with an out-of-range value or an unknown label."""
    checks = {
        name: F.when(F.col(name) < low, "too_low").when(F.col(name) > high, "too_high")
        for name, (low, high) in bounds.items()
    } | {
        name: F.when(~F.col(name).isin(*known), "unknown_label")
        for name, known in labels.items()
    }
    checked = df.select(REQUEST_ID, *alias_columns(checks))
    violations = unpivot_columns(
        checked,
        list(checks),
        "string",
        name="input_name",
        value="violation",
        keep=[REQUEST_ID],
    )
    # Deduplicate redelivered requests after filtering so that only violations are shuffled.
    return violations.filter(F.col("violation").isNotNull()).distinct()


def flag_extrapolation(
    df: DataFrame, training_maxima: Mapping[str, float | None]
) -> DataFrame:
    """Return one row per request and input that strictly exceeds its training maximum."""
    inputs = explode_records(
        {
            "input_name": F.lit(name),
            "input_value": F.col(name).cast("double"),
            "training_max": F.lit(maximum).cast("double"),
        }
        for name, maximum in training_maxima.items()
    )
    exceeds_max = F.col("input_value") > F.col("training_max")
    return df.select(REQUEST_ID, inputs).filter(exceeds_max).distinct()


def with_rupee_amount(
    df: DataFrame, column: str, symbol: str = money.RUPEE_SIGN
) -> DataFrame:
    """Convert a price in lakh to whole ``rupees`` and a ``rupee_label`` such as ₹6,39,356."""
    price = F.col(column)
    return df.withColumns(
        {
            "rupees": money.lakh_to_rupees(price),
            "rupee_label": money.format_rupees(price, symbol),
        }
    )


def with_price_label(
    df: DataFrame, column: str, symbol: str = money.RUPEE_SIGN
) -> DataFrame:
    """Add a ``price_label`` such as ₹6.39 Lakh or ₹1.25 Crore."""
    return df.withColumn("price_label", money.price_label(F.col(column), symbol))


def with_listing_labels(df: DataFrame) -> DataFrame:
    """Add display labels for showroom price (in lakh/crore and rupees), distance and age."""
    priced = with_rupee_amount(with_price_label(df, "present_price"), "present_price")
    return priced.withColumns(
        {
            "kms_label": F.concat(F.format_number("driven_kms", 0), F.lit(" km")),
            "age_label": F.concat(F.col("car_age").cast("string"), F.lit(" years")),
        }
    )
