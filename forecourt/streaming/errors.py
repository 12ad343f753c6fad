"""Incrementally maintain MAE, RMSE and R2 per training run and model from streamed predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.evaluation import ABSOLUTE_ERROR, regression_metrics
from forecourt.sources.incremental import KeyedTable
from forecourt.streaming import batches
from forecourt.vehicles import PREDICTION_SCHEMA

_KEYS = ("run_id", "model_name")


class ErrorMetrics:
    """Computes the batch metrics as a streaming aggregation with small, fixed state per model."""

    input_schema = PREDICTION_SCHEMA

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.metrics = KeyedTable(spark, f"{root}/metrics", _KEYS)

    def start(
        self, predictions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        worst_id = F.min(F.struct(-F.col(ABSOLUTE_ERROR), "prediction_id"))[
            "prediction_id"
        ]
        metrics_df = regression_metrics(
            predictions, _KEYS, worst_id.alias("worst_prediction_id")
        )
        return batches.start(metrics_df, self.root, self.store, interval)

    def store(self, metrics_df: DataFrame, batch_id: int) -> None:
        # Rewrite a replayed batch rather than skipping it: the aggregation state only advances when
        # the batch is consumed, and the upsert is idempotent.
        self.metrics.add(metrics_df)

    def read(self) -> DataFrame:
        return self.metrics.read()
