"""CSV files with headers: lossless round trips for job outputs and parsing of external files."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from forecourt.functions import csv_fields
from forecourt.functions.columns import ROW_ID, alias_columns, nan_to_null
from forecourt.operators.joins import attach_group_stats
from forecourt.operators.ordering import running_totals
from forecourt.runtime import materialize
from forecourt.sources.tables import file_stream_reader

# RFC 4180 quoting with no trimming: leading and trailing whitespace is significant in labels.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Cap the file size because multiline CSV is not splittable: one task reads each file.
_ROWS_PER_FILE = 2_000_000

_NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Cell type codes in precedence order; the highest in a column determines its type. Nulls promote
# integer columns to double unless that would lose precision.
_WHOLE, _GAP, _HUGE, _REAL, _TEXT = range(5)
_TYPES = {
    _WHOLE: "bigint",
    _GAP: "double",
    _HUGE: "bigint",
    _REAL: "double",
    _TEXT: "string",
}
# Spark reads any string equal to nullValue as null, so use a sentinel that is not in the data.
_NULL_SENTINEL_OPTIONS = {"nullValue": uuid.uuid4().hex}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV files with headers. Nulls become empty fields and empty strings become ``""``."""
    writer = df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(path, mode=mode)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back exactly what ``write_csv`` wrote."""
    options = {"lineSep": "\n", "multiLine": True, **_NULL_SENTINEL_OPTIONS}
    return spark.read.options(**_CSV_OPTIONS, **options).csv(
        path, schema, mode="FAILFAST"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
    missing: Sequence[str] = csv_fields.NULL_MARKERS,
) -> DataFrame:
    """Read a CSV file or directory with headers, accepting values like ``2014.0`` as integers.

    ``schema`` is applied by position. If it is omitted, names come from the header and types are
    inferred. If the files have no ``row_id`` column, one is generated in file order.
    Disable ``multiline`` if no field contains a line break, so that large files can be split.

    Empty fields and the null markers in ``missing`` are read as null. With no markers the read is
    lossless: ``""`` is an empty string and ``NA`` is a literal value.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, **_NULL_SENTINEL_OPTIONS, multiLine=multiline
    )
    raw_df = reader.csv(path, mode="FAILFAST")
    data_cols = [name for name in raw_df.columns if name != ROW_ID]
    if schema is not None and len(schema) != len(data_cols):
        raise ValueError(
            f"{path} has {len(data_cols)} columns, but {len(schema)} are declared."
        )
    if ROW_ID not in raw_df.columns:
        raw_df = number_in_file_order(with_file_metadata(raw_df), ROW_ID)
    cells = {
        name: csv_fields.missing_to_null(F.col(f"`{name}`"), missing)
        for name in data_cols
    }
    fields = schema or _infer_schema(raw_df, cells)
    typed_cols = (
        _cast_or_raise(cell, field)
        for cell, field in zip(cells.values(), fields, strict=True)
    )
    return nan_to_null(raw_df.select(F.col(ROW_ID).cast("bigint"), *typed_cols))


def _infer_schema(raw_df: DataFrame, cells: dict[str, Column]) -> StructType:
    # A column with a non-numeric value in the sample must be a string, so it skips the full scan.
    sample_rows = raw_df.select(*map(_infer_cell_type, cells.values())).head(100)
    type_codes = {
        name: _TEXT for name, codes in zip(cells, zip(*sample_rows)) if _TEXT in codes
    }
    if unresolved := [name for name in cells if name not in type_codes]:
        max_codes = raw_df.agg(
            *(F.max(_infer_cell_type(cells[name])) for name in unresolved)
        ).first()
        type_codes.update(zip(unresolved, max_codes))
    fields = (f"`{name}` {_TYPES[type_codes[name] or _WHOLE]}" for name in cells)
    return StructType.fromDDL(", ".join(fields))


def _infer_cell_type(cell: Column) -> Column:
    # Only cast integer strings: a failed cast throws inside Spark, which is much more expensive.
    as_bigint = cell.try_cast("bigint")
    type_by_magnitude = (
        F.when((F.octet_length(cell) < 16) | as_bigint.between(-(2**53), 2**53), _WHOLE)
        .when(as_bigint.isNotNull(), _HUGE)
        .otherwise(_REAL)
    )
    return (
        F.when(cell.isNull(), _GAP)
        .when(cell.rlike(_INTEGER_PATTERN), type_by_magnitude)
        .when(cell.rlike(_NUMBER_PATTERN), _REAL)
        .otherwise(_TEXT)
    )


def _cast_or_raise(cell: Column, field: StructField) -> Column:
    digits = F.when(
        cell.contains("."), F.regexp_replace(cell, r"\.0+\z", "")
    ).otherwise(cell)
    value = (digits if isinstance(field.dataType, IntegralType) else cell).try_cast(
        field.dataType
    )
    error_msg = F.concat(
        F.lit(f"{field.name} must be {field.dataType.simpleString()}, not "), cell
    )
    return F.when(cell.isNotNull(), F.coalesce(value, F.raise_error(error_msg))).alias(
        field.name
    )


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add the source file path and block offset to each row of a file source."""
    metadata = {
        "file_path": "_metadata.file_path",
        "_block": "_metadata.file_block_start",
    }
    return df.select(
        "*", *alias_columns({name: F.col(field) for name, field in metadata.items()})
    )


def number_in_file_order(df: DataFrame, id_col: str, start: int = 0) -> DataFrame:
    """Number the rows from ``with_file_metadata`` by file path and position, without sorting them.

    ``file_id`` is the row number of the file's first row.
    """
    block_keys = ["file_path", "_block"]
    indexed_df = materialize(df.withColumn(id_col, F.monotonically_increasing_id()))
    block_stats = indexed_df.groupBy(*block_keys).agg(
        F.min(id_col).alias("_first"), F.count("*").alias("_rows")
    )
    block_start_id = F.col("before") + start
    offsets = running_totals(block_stats, [], block_keys, F.col("_rows")).select(
        *block_keys,
        "_rows",
        (block_start_id - F.col("_first")).alias("_shift"),
        F.min(block_start_id).over(Window.partitionBy("file_path")).alias("file_id"),
    )
    joined_df = attach_group_stats(indexed_df, offsets, block_keys, "_rows")
    return joined_df.withColumn(id_col, F.col(id_col) + F.col("_shift")).drop(
        "_block", "_rows", "_shift"
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line as ``line_text``, with its ``line_id``, ``file_id`` and ``file_path``."""
    lines_df = with_file_metadata(spark.read.text(folder, lineSep="\n"))
    return number_in_file_order(
        lines_df.withColumnRenamed("value", "line_text"), "line_id"
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream raw lines as files arrive. Use ``number_in_file_order`` to number each micro-batch."""
    reader = file_stream_reader(spark, files_per_batch)
    return with_file_metadata(reader.text(folder, lineSep="\n")).withColumnRenamed(
        "value", "line_text"
    )
