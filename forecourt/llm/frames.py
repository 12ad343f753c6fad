"""DataFrame helpers that preserve unrelated columns, regardless of their names and types."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import fits_broadcast
from forecourt.runtime import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def store(df: DataFrame) -> DataFrame:
    """Call ``materialize`` on ``df`` and have Spark delete its shuffle files once it is written."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame captures this setting at creation time.
        df = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return materialize(df)


def with_struct_fields(
    df: DataFrame,
    struct_col: Column,
    derive: Callable[[Column], Mapping[str, Column]] = lambda _: {},
) -> DataFrame:
    """Evaluate a struct once, then add its fields and any columns ``derive`` computes from it."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    fields = {
        field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns({**fields, **derive(F.col(temp_col))}).drop(temp_col)


def join_as_struct(
    df: DataFrame,
    join_key: Column,
    table: DataFrame,
    output_col: str,
    how: str = "left",
) -> DataFrame:
    """Join ``join_key`` to the first column of ``table``, adding its row as struct ``output_col``.

    ``table`` is materialized and, if small enough, broadcast to avoid shuffling the text in ``df``.
    """
    table = store(table)
    lookup = table.select(F.struct("*").alias(output_col))
    if fits_broadcast(table):
        lookup = F.broadcast(lookup)
    return df.join(lookup, join_key == F.col(output_col)[table.columns[0]], how)


def semi_join(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is in the single-column DataFrame ``keys``."""
    return join_as_struct(df, F.col(key), keys, temp_column_name(), "left_semi")


def anti_join(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is null or not in the single-column DataFrame ``keys``."""
    return join_as_struct(df, F.col(key), keys, temp_column_name(), "left_anti")


def deduplicate_by_id(df: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each id. All null-id rows are kept."""
    id_counts = df.select(F.col(id_col).alias("id")).dropna().groupBy("id").count()
    duplicate_ids = store(id_counts.filter(F.col("count") > 1).select("id"))
    if duplicate_ids.isEmpty():
        return df
    duplicates = semi_join(df, id_col, duplicate_ids).select(F.struct("*").alias("row"))
    row = F.col("row")
    max_row = F.max_by(row, F.struct(row[order_col], F.to_json(row))).alias("row")
    return anti_join(df, id_col, duplicate_ids).union(
        duplicates.groupBy(row[id_col]).agg(max_row).select("row.*")
    )


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
