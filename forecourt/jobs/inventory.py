"""List the source, columns, categories and artifacts that the model report depends on."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from forecourt.functions.columns import data_columns
from forecourt.jobs.analyze import CATEGORY_PRICES, list_output_statuses
from forecourt.jobs.features import read_features
from forecourt.jobs.train import saved_model
from forecourt.operators.profiling import cardinality
from forecourt.sources.tables import create_literal_df
from forecourt.sources.versions import Output

log = logging.getLogger(__name__)


def run(out: Output, features: Output, train: Output, analyze: Output) -> None:
    """Write column cardinalities, category row counts and a 0/1 existence flag for each output."""
    feature_df = read_features(features)
    spec = saved_model(train).encoding.spec
    roles = {
        spec.target: "target",
        **dict.fromkeys(spec.numeric, "numeric_input"),
        **dict.fromkeys(spec.categorical, "categorical_input"),
    }
    outputs = list_output_statuses(features, train, analyze)
    missing = out.notes["missing_outputs"] = [
        output.name for output in outputs if not output.found
    ]
    if missing:
        log.warning("These outputs are missing: %s.", ", ".join(missing))
    rows = [
        ("source", "listings", features.notes["source_rows"], features.notes["source"]),
        ("dataset", "rows", analyze.read("market").first().row_count, None),
        ("dataset", "columns", len(data_columns(feature_df)), None),
        *(
            (roles.get(name, "excluded"), name, n, None)
            for name, n in cardinality(feature_df).collect()
        ),
        *(
            ("output", output.name, int(output.found), output.location)
            for output in outputs
        ),
    ]
    schema = "section string, subject string, item_count bigint, location string"
    category_counts = analyze.read(CATEGORY_PRICES).select(
        "variable", "category", "row_count", F.lit(None)
    )
    out.write_csv(
        "inventory", create_literal_df(out.spark, rows, schema).union(category_counts)
    )
