"""Readers for raw job inputs: a Parquet path, a CSV path or ``table:<catalog name>``."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

from forecourt.functions.columns import ROW_ID, nan_to_null, numeric_columns
from forecourt.sources import files
from forecourt.sources.csv import read_csv, read_lines
from forecourt.sources.tables import read_parquet
from forecourt.sources.versions import MissingInput
from forecourt.vehicles import REQUEST_SCHEMA, SALE_COLUMNS, SALE_SCHEMA

_CATALOG_PREFIX = "table:"

READ_MODES = ("marked", "declared", "inferred")


@dataclass(frozen=True)
class CsvFormat:
    """Read options for a CSV input. Columns are always matched by position.

    The ``declared`` mode applies the input's schema and preserves all values. ``marked`` also
    reads empty strings and markers such as ``NA`` as null. ``inferred`` handles nulls the same
    way but infers types from the data. Set ``splittable`` only if no field contains a line break;
    it lets multiple tasks read one file.
    """

    reading: str = READ_MODES[0]
    splittable: bool = False

    def __post_init__(self) -> None:
        if self.reading not in READ_MODES:
            raise ValueError(f"The reading must be one of: {', '.join(READ_MODES)}.")

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        null_options = {"missing": ()} if self.reading == "declared" else {}
        if self.reading != "inferred":
            return read_csv(spark, path, schema, not self.splittable, **null_options)
        df = read_csv(spark, path, multiline=not self.splittable)
        if len(df.columns) != len(schema) + 1:
            raise MissingInput(
                f"{path} should have {len(schema)} columns besides {ROW_ID}."
            )
        return df.toDF(ROW_ID, *schema.names)


def is_csv(spark: SparkSession, source: str) -> bool:
    """Return whether the source is a CSV file or a directory of CSV files, compressed or not."""
    if source.startswith(_CATALOG_PREFIX):
        return False
    name = source.rstrip("/").rpartition("/")[2]
    return ".csv" in name.lower() or files.has_glob_match(spark, source, "*.{csv,CSV}*")


def fingerprint_source(spark: SparkSession, source: str) -> str:
    """Return a short hash of the source's file listing, for change detection."""
    if source.startswith(_CATALOG_PREFIX):
        listing = "\n".join(
            [source, *sorted(read_table_or_parquet(spark, source).inputFiles())]
        )
    elif files.exists(spark, source):
        listing = "\n".join(files.list_file_metadata(spark, source))
    else:
        raise MissingInput(f"{source} does not exist.")
    return hashlib.sha256(listing.encode()).hexdigest()[:16]


def read_table_or_parquet(spark: SparkSession, source: str) -> DataFrame:
    """Read a catalog table or a Parquet path."""
    if source.startswith(_CATALOG_PREFIX):
        return nan_to_null(spark.table(source.removeprefix(_CATALOG_PREFIX)))
    return read_parquet(spark, source)


def read_sales(
    spark: SparkSession, source: str, csv: CsvFormat = CsvFormat()
) -> DataFrame:
    """Read raw sales. Tables need a ``row_id``; CSV files need the nine data columns in order."""
    if is_csv(spark, source):
        return _validate_inferred_types(
            csv.read(spark, source, SALE_SCHEMA), SALE_SCHEMA, source
        )
    sales = read_table_or_parquet(spark, source)
    required_cols = (ROW_ID, *SALE_COLUMNS)
    if missing := [
        name for name in required_cols if name not in map(str.lower, sales.columns)
    ]:
        raise MissingInput(
            f"{source} lacks these columns of a sale: {', '.join(missing)}."
        )
    return sales.select(*required_cols)


def read_requests(
    spark: SparkSession, source: str, csv: CsvFormat = CsvFormat()
) -> DataFrame:
    """Read price requests. CSV files need the request ID and the seven model inputs in order."""
    if is_csv(spark, source):
        requests = csv.read(spark, source, REQUEST_SCHEMA).drop(ROW_ID)
        return _validate_inferred_types(requests, REQUEST_SCHEMA, source)
    return read_table_or_parquet(spark, source)


def read_raw_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read unparsed CSV lines, either from CSV files or from a table of lines."""
    return (
        read_lines(spark, source)
        if is_csv(spark, source)
        else read_table_or_parquet(spark, source)
    )


def _validate_inferred_types(
    df: DataFrame, schema: StructType, source: str
) -> DataFrame:
    """Check that the schema's numeric columns were read as numeric, and cast the rest to string."""
    numeric_cols = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    if invalid := [name for name in numeric_cols if name not in numeric_columns(df)]:
        raise MissingInput(
            f"{source} has text in these numeric columns: {', '.join(invalid)}."
        )
    string_cols = (name for name in schema.names if name not in numeric_cols)
    return df.withColumns({name: df[name].cast("string") for name in string_cols})
