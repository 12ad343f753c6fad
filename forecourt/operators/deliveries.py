"""Parse delivered CSV files from rows of ``line_id``, ``file_id`` and ``line_text``.

Parsing is partition-local, so a file never has to be collected into a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, StructType

from forecourt.functions.columns import alias_columns
from forecourt.functions.csv_fields import (
    ANY_FIELD,
    INTEGER,
    NUMBER,
    WHOLE_NUMBER,
    matches_field_patterns,
    missing_to_null,
    numeric_field_pattern,
    split_raw_fields,
    unquote,
)
from forecourt.operators.joins import attach_group_stats

SKIPPED = "skipped"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"
ACCEPTED = "accepted"
OUTCOMES = (SKIPPED, BAD_SHAPE, BAD_NUMBER, ACCEPTED)


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _numeric_pattern(dtype: DataType) -> str:
    if not isinstance(dtype, NumericType):
        return ANY_FIELD
    return numeric_field_pattern(
        WHOLE_NUMBER if isinstance(dtype, IntegralType) else NUMBER
    )


def _parse_field(field: Column) -> Column:
    return missing_to_null(unquote(field))


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add each line's ``outcome`` and, if it is accepted, its typed fields.

    Only blank lines are skipped. A header is rejected like any line with text in a numeric field.
    Validation uses whole-line regexes, so queries that only count outcomes never split fields.
    """
    body = F.col("_body")
    outcome = (
        F.when(
            matches_field_patterns(
                body, *(_numeric_pattern(field.dataType) for field in schema)
            ),
            ACCEPTED,
        )
        .when(matches_field_patterns(body, *[ANY_FIELD] * len(schema)), BAD_NUMBER)
        .when(body != "", BAD_SHAPE)
        .otherwise(SKIPPED)
    )
    fields = F.when(
        F.col("outcome") == ACCEPTED, F.transform(split_raw_fields(body), _parse_field)
    )

    def cast_field(index: int, dtype: DataType) -> Column:
        value = F.col("_cells")[index]
        if isinstance(dtype, IntegralType):
            value = F.substring_index(value, ".", 1)
        return value.cast(dtype)

    values = {
        field.name: cast_field(index, field.dataType)
        for index, field in enumerate(schema)
    }
    return (
        lines.withColumn("_body", _strip_carriage_return(F.col("line_text")))
        .withColumn("outcome", outcome)
        .withColumn("_cells", fields)
        .select(*lines.columns, "outcome", *alias_columns(values))
    )


def parse_files(lines: DataFrame, schema: StructType) -> DataFrame:
    """Like ``parse_lines``, but skip each file's first line as a header without parsing it."""
    headers = lines.groupBy("file_id").agg(
        F.min("line_id").alias("_header"), F.count("*").alias("_lines")
    )
    body = F.when(F.col("line_id") != F.col("_header"), F.col("line_text"))
    with_header_id = attach_group_stats(lines, headers, ["file_id"], "_lines")
    return parse_lines(
        with_header_id.withColumn("line_text", body).select(*lines.columns), schema
    )


def accepted_records(parsed: DataFrame, schema: StructType) -> DataFrame:
    return parsed.filter(F.col("outcome") == ACCEPTED).select(
        "line_id", "file_id", *schema.names
    )


def rejected_lines(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Return the lines that failed parsing, with their file, text and rejection ``reason``."""
    rejected = parsed.filter(F.col("outcome").isin(BAD_SHAPE, BAD_NUMBER))
    return rejected.drop(*schema.names).withColumnRenamed("outcome", "reason")


def _count_excluding_header(code_col: str, code: int) -> Column:
    """Count a file's lines matching ``code``, subtracting the header afterwards to avoid a join."""
    header_matches = F.min_by(code_col, "line_id").eqNullSafe(code)
    return F.count_if(F.col(code_col) == code) - header_matches.cast("int")


def load_report(parsed: DataFrame) -> DataFrame:
    """Count lines by outcome for each file. The header counts as skipped."""
    position = F.array_position(F.lit(list(OUTCOMES)), F.col("outcome"))
    encoded = parsed.withColumn("_code", position - 1)
    counts = {
        name: _count_excluding_header("_code", code)
        for code, name in enumerate(OUTCOMES)
    }
    counts[SKIPPED] += 1
    return encoded.groupBy("file_id").agg(
        F.count("*").alias("line_count"), *alias_columns(counts)
    )


def infer_column_types(lines: DataFrame, width: int) -> DataFrame:
    """Infer each file's column types from its well-formed lines.

    Any non-numeric value makes a column ``string``, and any null promotes integers to ``double``.
    """
    count_cols = ("missing_count", "integer_count", "decimal_count", "text_count")
    body, value = F.col("_body"), F.col("_cell")
    fields = F.when(
        matches_field_patterns(body, *[ANY_FIELD] * width), split_raw_fields(body)
    )
    # Keep malformed lines, with null type codes, because one of them may be the file's header.
    padded = F.coalesce(fields, F.array_repeat(F.lit(None), width))
    type_code = (
        F.when(F.col("_field").isNull(), None)
        .when(value.isNull(), 0)
        .when(matches_field_patterns(value, INTEGER), 1)
        .when(matches_field_patterns(value, NUMBER), 2)
        .otherwise(3)
    )
    type_counts = (
        lines.withColumn("_body", _strip_carriage_return(F.col("line_text")))
        .select("file_id", "line_id", F.posexplode(padded).alias("_index", "_field"))
        .withColumn("_cell", _parse_field(F.col("_field")))
        .withColumn("_kind", type_code)
        .groupBy("file_id", (F.col("_index") + 1).alias("column_position"))
        .agg(
            *(
                _count_excluding_header("_kind", code).alias(name)
                for code, name in enumerate(count_cols)
            )
        )
    )
    field_count = sum(map(F.col, count_cols))
    inferred_type = (
        F.when(F.col("text_count") > 0, "string")
        .when(F.col("integer_count") == field_count, "bigint")
        .otherwise("double")
    )
    return type_counts.filter(field_count > 0).select(
        "file_id", "column_position", inferred_type.alias("inferred_type"), *count_cols
    )
