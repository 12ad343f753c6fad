"""Schemas and business constants for the used-vehicle tables. Prices are in lakh."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from forecourt.models.spec import FeatureSpec

# Ages are computed relative to this year rather than the current date, for reproducible results.
AS_OF_YEAR = 2026

SALE_SCHEMA = (
    StructType()
    .add("car_name", StringType())
    .add("car_year", LongType())
    .add("selling_price", DoubleType())
    .add("present_price", DoubleType())
    .add("driven_kms", LongType())
    .add("fuel_type", StringType())
    .add("selling_type", StringType())
    .add("transmission", StringType())
    .add("owners", LongType())
)
SALE_COLUMNS = tuple(SALE_SCHEMA.names)

REQUEST_SCHEMA = (
    StructType()
    .add("request_id", LongType())
    .add("present_price", DoubleType())
    .add("driven_kms", LongType())
    .add("owners", LongType())
    .add("car_age", LongType())
    .add("fuel_type", StringType())
    .add("selling_type", StringType())
    .add("transmission", StringType())
)

# Streaming input schemas. Timestamps are NTZ, so dates do not depend on the session time zone.
LINE_SCHEMA = (
    StructType()
    .add("line_id", LongType())
    .add("file_id", LongType())
    .add("line_text", StringType())
)
UPDATE_SCHEMA = (
    StructType(list(SALE_SCHEMA))
    .add("update_id", LongType())
    .add("row_id", LongType())
    .add("sent_at", TimestampNTZType())
)
TIMED_REQUEST_SCHEMA = StructType(list(REQUEST_SCHEMA)).add(
    "requested_at", TimestampNTZType()
)
PREDICTION_SCHEMA = (
    StructType()
    .add("prediction_id", LongType())
    .add("run_id", LongType())
    .add("model_name", StringType())
    .add("actual_price", DoubleType())
    .add("predicted_price", DoubleType())
)

PRICE = "selling_price"
NUMERIC_INPUTS = ("present_price", "driven_kms", "owners", "car_age")
CATEGORIES = ("fuel_type", "selling_type", "transmission")
PRICE_SPEC = FeatureSpec(PRICE, NUMERIC_INPUTS, CATEGORIES)
# Feature table columns excluded from the model inputs, with the reason for each.
EXCLUDED_FEATURES = {
    "car_name": "it takes too many values, most of them with too few sales to learn from",
    "car_year": "car_age says the same",
}

# Columns that must be non-negative and whose highest values should be reviewed as outliers.
AMOUNTS = (PRICE, "present_price", "driven_kms")
NUMERIC_FEATURES = ("car_year", "car_age", "present_price", "driven_kms", "owners")

# Price scatter charts: maps each x-axis column to the column that colours the points, if any.
SCATTER_CHARTS = {
    "present_price": "transmission",
    "car_age": "fuel_type",
    "driven_kms": None,
}

# Maximum number of bins per numeric input for the tree models.
TREE_BINS = {"present_price": 64, "driven_kms": 8, "owners": 8, "car_age": 32}

# Request form defaults, slider ranges and categorical options.
REQUEST_DEFAULTS = {
    "present_price": 6.0,
    "driven_kms": 30_000,
    "owners": 0,
    "car_age": 5,
    "fuel_type": "Petrol",
    "selling_type": "Dealer",
    "transmission": "Manual",
}
FORM_LIMITS = {
    "present_price": (0.5, 300.0),
    "driven_kms": (0, 300_000),
    "owners": (0, 3),
    "car_age": (0, 30),
}
FORM_LABELS = {
    "fuel_type": ("Petrol", "Diesel", "CNG"),
    "selling_type": ("Dealer", "Individual"),
    "transmission": ("Manual", "Automatic"),
}
EXPECTED_VALUES = {**FORM_LABELS, "owners": (0, 1, 2, 3)}

# Feature overrides that should increase the predicted price of any vehicle.
UPGRADE_OVERRIDES = {
    "present_price": 25.0,
    "fuel_type": "Diesel",
    "transmission": "Automatic",
}
