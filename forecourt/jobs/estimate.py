"""Score raw requests with the saved model, producing price estimates, error bands and warnings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.jobs.train import saved_model, read_test_mae
from forecourt.models.scoring import estimate
from forecourt.operators.requests import REQUEST_ID, validate_requests
from forecourt.runtime import run_concurrently, materialize
from forecourt.sources.versions import Output

ESTIMATES = "price_estimates"
REJECTED = "rejected_requests"


def run(out: Output, requests: DataFrame, train: Output) -> None:
    """Score valid requests and write invalid ones unscored, with a flag per rejection reason."""
    model, mae, validated = run_concurrently(
        out.spark,
        lambda: saved_model(train),
        lambda: read_test_mae(train),
        lambda: materialize(validate_requests(requests)),
    )
    is_valid = F.col("is_valid")
    run_concurrently(
        out.spark,
        lambda: out.write_parquet(
            ESTIMATES, estimate(model, validated.filter(is_valid), mae)
        ),
        lambda: out.write_parquet(REJECTED, validated.filter(~is_valid)),
    )


def build_responses(estimates: Output) -> DataFrame:
    """Return one response per request, with status ``ok``, ``negative`` or ``invalid``."""
    rejected = estimates.read(REJECTED).select(
        REQUEST_ID, F.lit("invalid").alias("status")
    )
    scored = estimates.read(ESTIMATES).select(
        REQUEST_ID, "status", "estimate", "band_low", "band_high", "extrapolated"
    )
    return scored.unionByName(rejected, allowMissingColumns=True)
