"""Preprocessing fitted on training data: imputation values, category labels and numeric maxima.

Features are the numeric inputs followed by a one-hot encoding of each categorical input, with no
category dropped. A label not seen in training is encoded as all zeros.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import (
    alias_columns,
    aggregate_columns,
    unpivot_columns,
)
from forecourt.models.spec import FeatureSpec
from forecourt.models.split import SPLIT_NAME, TEST, TRAIN, Split
from forecourt.operators.census import Fills
from forecourt.operators.cleaning import fill_values
from forecourt.operators.profiling import label_counts
from forecourt.operators.quantiles import quantile, value_ranks
from forecourt.runtime import run_concurrently

# Labels are stored in the model, so cap their cardinality before collecting them to the driver.
MAX_LABELS_SETTING = "spark.forecourt.maxLabels"
MAX_LABELS = 4096


@dataclass(frozen=True)
class Encoding:
    """Encodes raw inputs as features, using expressions that support both batch and streaming."""

    spec: FeatureSpec
    fills: dict[str, float | str | None]
    labels: dict[str, list[str]]
    maxima: dict[str, float | None]

    @property
    def feature_names(self) -> list[str]:
        indicators = (
            f"{c}_{label}" for c in self.spec.categorical for label in self.labels[c]
        )
        return [*self.spec.numeric, *indicators]

    @property
    def width(self) -> int:
        return len(self.feature_names)

    def filled(self, name: str) -> Column:
        """Return an input with nulls imputed. Nulls remain if it had no values in training."""
        dtype = "double" if name in self.spec.numeric else "string"
        return F.coalesce(F.col(name).cast(dtype), F.lit(self.fills[name]).cast(dtype))

    def label_index(self, name: str) -> Column:
        """Return the index of an input's imputed label among its known labels, or null if unseen."""
        known_labels = F.lit(self.labels[name]).cast("array<string>")
        return (
            F.nullifzero(F.array_position(known_labels, self.filled(name))) - 1
        ).cast("int")

    def slot(self, name: str) -> Column:
        """Return the index of this input's active indicator in the feature vector."""
        preceding_cols = self.spec.categorical[: self.spec.categorical.index(name)]
        offset = len(self.spec.numeric) + sum(
            len(self.labels[column]) for column in preceding_cols
        )
        return self.label_index(name) + offset

    def indicators(self, name: str, index: Column | None = None) -> Column:
        """Return an input's one-hot array. ``index`` defaults to its ``label_index``."""
        index = self.label_index(name) if index is None else index
        count, zero = len(self.labels[name]), F.lit(0)
        one_hot = F.concat(
            F.array_repeat(zero, index),
            F.array(F.lit(1)),
            F.array_repeat(zero, count - 1 - index),
        )
        return F.coalesce(one_hot, F.array_repeat(zero, count))


def fit_imputer(train_df: DataFrame, spec: FeatureSpec) -> Fills:
    """Compute the training median of each numeric input and the mode of each categorical input."""
    categorical_cols = {name: F.col(name).cast("string") for name in spec.categorical}
    return fill_values(train_df.select(*spec.numeric, *alias_columns(categorical_cols)))


def training_maxima(train_df: DataFrame, spec: FeatureSpec) -> dict[str, float | None]:
    """Return the maximum of each numeric input, above which a model extrapolates."""
    maxima = aggregate_columns(
        train_df, spec.numeric, lambda name: {"maximum": F.max(name).cast("double")}
    )
    return dict(maxima.collect())


def input_ranks(
    train_df: DataFrame, spec: FeatureSpec, levels: list[float] | None = None
) -> DataFrame:
    """Compute ``value_ranks`` for each numeric input, keyed by ``column_name``."""
    values = unpivot_columns(train_df, spec.numeric, "double").filter(
        F.col("value").isNotNull()
    )
    return value_ranks(values, ["column_name"], "value", levels=levels)


def fit_encoding(
    train_df: DataFrame, spec: FeatureSpec, ranks: DataFrame | None = None
) -> Encoding:
    """Fit the encoding on training data. Pass precomputed ``input_ranks`` to reuse them."""

    def collect_medians_and_maxima() -> list:
        ranks_df = input_ranks(train_df, spec, [0.5]) if ranks is None else ranks
        return (
            ranks_df.groupBy("column_name").agg(quantile(0.5), F.max("value")).collect()
        )

    limit = int(train_df.sparkSession.conf.get(MAX_LABELS_SETTING, str(MAX_LABELS)))
    label_counts_df = label_counts(train_df, spec.categorical).limit(limit + 1)
    numeric_stats, counts = run_concurrently(
        train_df.sparkSession, collect_medians_and_maxima, label_counts_df.collect
    )
    if len(counts) > limit:
        raise ValueError(
            f"{', '.join(spec.categorical)} have over {limit} labels between them. "
            f"Leave many-valued columns out, group their labels, or raise {MAX_LABELS_SETTING}."
        )
    fills = dict.fromkeys(spec.inputs)
    maxima = dict.fromkeys(spec.numeric)
    for name, median, maximum in numeric_stats:
        fills[name], maxima[name] = median, maximum
    labels = {}
    for name in spec.categorical:
        counts_by_label = {
            label: count for column, label, count in counts if column == name
        }
        labels[name] = sorted(counts_by_label)
        fills[name] = max(labels[name], key=counts_by_label.get, default=None)
    return Encoding(spec, fills, labels, maxima)


def build_imputation_report(split: Split, spec: FeatureSpec) -> DataFrame:
    """Report each input's fill value and its null counts in the training and test sets."""
    fills = fit_imputer(split.train, spec)

    def build_aggregations(name: str) -> dict[str, Column]:
        is_numeric = name in spec.numeric
        is_null = F.col(name).isNull()
        return {
            "numeric_fill": F.lit(fills[name] if is_numeric else None).cast("double"),
            "label_fill": F.lit(None if is_numeric else fills[name]).cast("string"),
            "train_gaps": F.count_if(is_null & (F.col(SPLIT_NAME) == TRAIN)),
            "test_gaps": F.count_if(is_null & (F.col(SPLIT_NAME) == TEST)),
        }

    report = aggregate_columns(split.rows, spec.inputs, build_aggregations)
    return report.withColumnRenamed("column_name", "input_name")


def feature_matrix(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Return sparse features: imputed numeric inputs, ``<input>_slot`` columns and ``width``."""
    numeric_cols = {name: encoding.filled(name) for name in encoding.spec.numeric}
    slot_cols = {
        f"{name}_slot": encoding.slot(name) for name in encoding.spec.categorical
    }
    encoded_df = df.withColumns({**numeric_cols, **slot_cols}).drop(
        *encoding.spec.categorical
    )
    metadata = {"feature_names": encoding.feature_names}
    return encoded_df.select(
        "*", F.lit(encoding.width).alias("width", metadata=metadata)
    )


def one_hot_encode(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Add ``<input>_flags`` for each categorical input: a one-hot string such as 010."""
    return df.withColumns(
        {
            f"{name}_flags": F.array_join(
                encoding.indicators(name).cast("array<string>"), ""
            )
            for name in encoding.spec.categorical
        }
    )
