"""Per-column value frequencies for a table.

Null counts, ranges, moments, quantiles, modes and domains can all be derived from these counts,
so a job that needs several univariate statistics only has to scan the source table once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import stats
from forecourt.functions.columns import (
    ROW_ID,
    data_columns,
    numeric_columns,
    unpivot_columns,
)
from forecourt.operators.quantiles import value_mean
from forecourt.runtime import materialize
from forecourt.sources.tables import create_literal_df

Fills = Mapping[str, float | str | None]

_VALUE_STRUCT_TYPE = "struct<value: double, exact: bigint, label: string>"


@dataclass(frozen=True)
class FrequencyTable:
    """Value counts: ``cells`` holds ``n`` and ``first_row_id`` per column and distinct value.

    ``numeric`` columns populate ``value`` and all others ``label``. Both are null for a null input.
    """

    cells: DataFrame
    types: Mapping[str, str]
    numeric: Sequence[str]

    def numbers(self) -> DataFrame:
        """Return each non-null ``value`` of the numeric columns with its count ``n``."""
        return self.cells.filter(F.col("value").isNotNull()).select(
            "column_name", "value", "n"
        )

    def labels(self) -> DataFrame:
        """Return each non-null ``label`` of the categorical columns with its ``row_count``."""
        non_null = self.cells.filter(F.col("label").isNotNull())
        return non_null.select("column_name", "label", F.col("n").alias("row_count"))

    def first_rows(self, columns: Sequence[str]) -> DataFrame:
        """Return each non-null value of ``columns`` as a string ``label`` with ``first_row_id``."""
        label = F.coalesce("label", F.col("value").cast("string")).alias("label")
        selected = self.cells.filter(F.col("column_name").isin(*columns))
        return selected.select("column_name", label, "first_row_id").dropna(
            subset="label"
        )

    def shape(self) -> DataFrame:
        """Return the position, data type, row count and null count of every column."""
        null_count = F.sum(F.when(_is_missing(), F.col("n")).otherwise(0))
        count_rows = (
            self.cells.groupBy("column_name").agg(F.sum("n"), null_count).collect()
        )
        counts = {name: rest for name, *rest in count_rows}
        return create_literal_df(
            self.cells.sparkSession,
            (
                (name, position, dtype, name in self.numeric, *counts.get(name, (0, 0)))
                for position, (name, dtype) in enumerate(self.types.items(), start=1)
            ),
            "column_name string, column_position int, data_type string, is_numeric boolean,"
            " row_count bigint, null_count bigint",
        )

    def ranges(self) -> DataFrame:
        """Return count, negative count, range, mean and sample std per non-empty numeric column."""
        numeric_counts = self.numbers()
        value = F.col("value")
        n = F.col("n")
        column_stats = numeric_counts.groupBy("column_name").agg(
            F.sum(n).alias("value_count"),
            F.sum(F.when(value < 0, n).otherwise(0)).alias("negative_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.when(stats.has_variation(value), value_mean())
            .otherwise(F.min(value))
            .alias("mean"),
        )
        variance = F.try_divide(F.sum(n * (value - F.col("mean")) ** 2), F.sum(n) - 1)
        # Safe to broadcast: the statistics have one row per column.
        with_stats = numeric_counts.join(F.broadcast(column_stats), "column_name")
        return with_stats.groupBy(column_stats.columns).agg(
            F.sqrt(variance).alias("std")
        )

    def filled(self, fill_values: Fills) -> FrequencyTable:
        """Return the frequency table that results from replacing nulls with ``fill_values``."""
        spark = self.cells.sparkSession
        rows = (
            (name, fill, None) if name in self.numeric else (name, None, fill)
            for name, fill in fill_values.items()
        )
        fills_df = create_literal_df(
            spark, rows, "column_name string, fill_value double, fill_label string"
        )
        frequencies = (
            self.cells.join(F.broadcast(fills_df), "column_name", "left")
            .groupBy(
                "column_name",
                F.coalesce("value", "fill_value").alias("value"),
                F.coalesce("label", "fill_label").alias("label"),
            )
            .agg(F.sum("n").alias("n"), F.min("first_row_id").alias("first_row_id"))
        )
        return replace(self, cells=frequencies)


def build_frequency_table(df: DataFrame) -> FrequencyTable:
    """Materialize value counts for all data columns, partially aggregating before the shuffle."""
    columns = data_columns(df)
    numeric = numeric_columns(df)
    types = dict(df.dtypes)

    def to_value_struct(name: str) -> Column:
        if name not in numeric:
            return F.struct(F.lit(None), F.lit(None), name)
        # The hash distinguishes 64-bit values that would be equal once cast to double.
        return F.struct(name, F.xxhash64(name), F.lit(None))

    row_id = F.col(ROW_ID) if ROW_ID in df.columns else F.lit(None).cast("bigint")
    rows = df.select(
        row_id.alias(ROW_ID), *(to_value_struct(name).alias(name) for name in columns)
    )
    frequencies = (
        unpivot_columns(rows, columns, _VALUE_STRUCT_TYPE, value="cell", keep=[ROW_ID])
        .groupBy("column_name", "cell.value", "cell.exact", "cell.label")
        .agg(F.count("*").alias("n"), F.min(ROW_ID).alias("first_row_id"))
        .drop("exact")
    )
    return FrequencyTable(
        materialize(frequencies), {name: types[name] for name in columns}, numeric
    )


def _is_missing() -> Column:
    return F.col("value").isNull() & F.col("label").isNull()
