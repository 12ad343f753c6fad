"""Helpers for selecting columns by type and reshaping from wide to long format."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

# Row position in the source. Used to order and identify rows; not a data column.
ROW_ID = "row_id"
# Contiguous row index in a prepared table.
ROW_INDEX = "row_index"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Normalize NaN to null, since Spark treats NaN as the largest number rather than missing."""
    float_fields = [
        f for f in df.schema if isinstance(f.dataType, (FloatType, DoubleType))
    ]
    return df.withColumns(
        {f.name: F.nanvl(f.name, F.lit(None).cast(f.dataType)) for f in float_fields}
    )


def data_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in (ROW_ID, ROW_INDEX)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name in data_columns(df)
        if isinstance(df.schema[name].dataType, NumericType)
    ]


def categorical_columns(df: DataFrame) -> list[str]:
    numeric = numeric_columns(df)
    return [name for name in data_columns(df) if name not in numeric]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, treating null as false so the result is never null."""
    return F.coalesce(reduce(or_, conditions, F.lit(False)), F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit record hash. Null flags are included because ``xxhash64`` skips nulls."""
    return F.xxhash64(*columns, *(F.col(name).isNull() for name in columns))


def seeded_sort_key(seed: int, id_column: str = ROW_ID) -> Column:
    """Return a pseudorandom sort key determined only by the seed and row ID."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")))


def struct_array(records: Iterable[Mapping[str, Column]]) -> Column:
    return F.array(*(F.struct(*alias_columns(record)) for record in records))


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that emits one row per record."""
    return F.inline(struct_array(records))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    value_type: str,
    *,
    name: str = "column_name",
    value: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and column, so all columns can be processed in one scan."""
    if not columns:
        placeholders = {name: F.lit(""), value: F.lit(None).cast(value_type)}
        return df.limit(0).select(*keep, *alias_columns(placeholders))
    values = alias_columns(
        {column: F.col(column).cast(value_type) for column in columns}
    )
    return df.unpivot(list(keep), values, name, value)


def unpivot_categories(df: DataFrame, columns: Sequence[str], *keep: str) -> DataFrame:
    """Unpivot categorical columns into ``variable`` and ``category``, dropping null categories."""
    unpivoted = unpivot_columns(
        df, columns, "string", name="variable", value="category", keep=keep
    )
    return unpivoted.filter(F.col("category").isNotNull())


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row. Aggregates ignore it, but it guarantees a group for each column."""
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    return df.unionByName(null_row, allowMissingColumns=True)


def aggregate_numeric_columns(
    df: DataFrame,
    columns: Sequence[str],
    agg_exprs: Mapping[str, Column],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per numeric column, aggregating over ``value`` (the column cast to double).

    The plan has one set of aggregates regardless of column count, so codegen stays enabled.
    """
    unpivoted = unpivot_columns(append_null_row(df), columns, "double", keep=keep)
    return unpivoted.groupBy("column_name").agg(*alias_columns(agg_exprs))


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Compute one row of aggregates per column in a single pass, even if ``df`` is empty."""
    if not columns:
        return aggregate_columns(
            df.select(F.lit(0.0).alias("value")), ["value"], build_aggs
        ).limit(0)
    records = (
        F.struct(*alias_columns({"column_name": F.lit(name), **build_aggs(name)}))
        for name in columns
    )
    return df.agg(F.array(*records).alias("records")).select(F.inline("records"))
