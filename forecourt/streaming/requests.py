"""Score a stream of price requests and monitor its daily data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.columns import any_of, alias_columns
from forecourt.models.scoring import score
from forecourt.models.store import Model
from forecourt.operators.requests import (
    REQUEST_ID,
    rejection_reasons,
    validate_requests,
)
from forecourt.runtime import materialize
from forecourt.sources.incremental import AppendTable, AggregateTable
from forecourt.streaming import batches
from forecourt.vehicles import (
    FORM_LABELS,
    PRICE_SPEC,
    REQUEST_SCHEMA,
    TIMED_REQUEST_SCHEMA,
)


class PriceEstimates:
    """Writes exactly one estimate per valid request, or one rejection with reasons if invalid."""

    input_schema = REQUEST_SCHEMA

    def __init__(self, spark: SparkSession, root: str, model: Model):
        self.root = root
        self.model = model
        self.estimates = AppendTable(spark, f"{root}/estimates")
        self.rejected = AppendTable(spark, f"{root}/rejected")

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        return batches.start(requests, self.root, self.store, interval)

    def store(self, requests: DataFrame, batch_id: int) -> None:
        validated_df = materialize(validate_requests(requests))
        is_valid = F.col("is_valid")
        valid_df = batches.filter_new_rows(
            self.estimates, validated_df.filter(is_valid), REQUEST_ID
        )
        estimates_df = score(self.model, valid_df, "estimate").select(
            REQUEST_ID, "estimate", (F.col("estimate") < 0).alias("unrealistic")
        )
        self.estimates.add(estimates_df, batch_id)
        invalid_df = batches.filter_new_rows(
            self.rejected, validated_df.filter(~is_valid), REQUEST_ID
        )
        self.rejected.add(invalid_df, batch_id)

    def read(self) -> DataFrame:
        return self.estimates.read()


class DailyRequestQuality:
    """Daily counts of deliveries and of distinct, invalid, incomplete and unknown-label requests."""

    input_schema = TIMED_REQUEST_SCHEMA
    _FINDINGS = (
        "requests",
        "invalid_requests",
        "incomplete_requests",
        "unknown_label_requests",
    )

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        aggregations = dict.fromkeys(("deliveries", *self._FINDINGS), F.sum)
        self.days = AggregateTable(spark, f"{root}/days", aggregations)
        self.seen = AppendTable(spark, f"{root}/seen")

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        return batches.start(requests, self.root, self.store, interval)

    def store(self, requests: DataFrame, batch_id: int) -> None:
        quality_flags = {
            "requests": F.lit(True),
            "invalid_requests": any_of(rejection_reasons().values()),
            "incomplete_requests": any_of(
                F.col(name).isNull() for name in PRICE_SPEC.inputs
            ),
            "unknown_label_requests": any_of(
                ~F.col(name).isin(*known_labels)
                for name, known_labels in FORM_LABELS.items()
            ),
        }
        request_day = F.col("requested_at").cast("date").alias("request_day")
        deliveries_df = materialize(
            requests.groupBy(
                REQUEST_ID, request_day, *alias_columns(quality_flags)
            ).agg(F.count("*").alias("deliveries"))
        )
        new_df = materialize(
            batches.filter_new_rows(
                self.seen, deliveries_df.drop("deliveries"), REQUEST_ID
            )
        )
        daily_counts_df = (
            deliveries_df.select("request_day", "deliveries")
            .unionByName(new_df, allowMissingColumns=True)
            .groupBy("request_day")
            .agg(
                F.sum("deliveries").alias("deliveries"),
                *(F.count_if(name).alias(name) for name in self._FINDINGS),
            )
        )
        # Write the counts first: a replayed batch finds the same new requests only as long as their
        # ids have not been stored.
        self.days.add(daily_counts_df, batch_id)
        self.seen.add(new_df.select(REQUEST_ID), batch_id)

    def read(self) -> DataFrame:
        return self.days.read()
