"""Queries for CSV ingestion and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.columns import ROW_ID, numeric_columns, union_all
from forecourt.jobs import ingest
from forecourt.operators import deliveries
from forecourt.plans import tables
from forecourt.runtime import new_scratch_path
from forecourt.sources.csv import write_csv
from forecourt.sources.inputs import CsvFormat
from forecourt.vehicles import SALE_SCHEMA

_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'
_NUMBER = r"'-?[0-9]{1,15}(\.[0-9]+)?'"
_WHOLE = r"'-?[0-9]{1,15}(\.0+)?'"

PARSED_LINES = rf"""trimmed AS (
  SELECT *, regexp_replace(line_text, '\r$', '') AS body,
         line_id = min(line_id) OVER (PARTITION BY file_id) AS is_header
  FROM listing_lines),
unquoted AS (
  SELECT *, CASE WHEN regexp_full_match(body, '{_FIELD}(?:,{_FIELD}){{8}}')
                 THEN [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                       FOR f IN regexp_extract_all(body || ',', '({_FIELD}),', 1)] END AS fields
  FROM trimmed),
cells AS (
  SELECT *, [CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN f END
             FOR f IN fields] AS c
  FROM unquoted),
parsed AS (
  SELECT *, CASE WHEN coalesce(body, '') = '' THEN 'skipped'
                 WHEN c IS NULL THEN 'bad_shape'
                 WHEN c[2] NOT SIMILAR TO {_WHOLE} OR c[3] NOT SIMILAR TO {_NUMBER}
                   OR c[4] NOT SIMILAR TO {_NUMBER} OR c[5] NOT SIMILAR TO {_WHOLE}
                   OR c[9] NOT SIMILAR TO {_WHOLE} THEN 'bad_number'
                 ELSE 'accepted' END AS outcome
  FROM cells),
records AS (
  SELECT line_id, file_id, is_header, c[1] AS car_name, try_cast(c[2] AS BIGINT) AS car_year,
         try_cast(c[3] AS DOUBLE) AS selling_price, try_cast(c[4] AS DOUBLE) AS present_price,
         try_cast(c[5] AS BIGINT) AS driven_kms, c[6] AS fuel_type, c[7] AS selling_type,
         c[8] AS transmission, try_cast(c[9] AS BIGINT) AS owners
  FROM parsed WHERE outcome = 'accepted')"""


def ingest_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files, quarantine malformed lines and return the accepted records."""
    return ingest.accepted(tables.new_workspace(spark, data_dir).run("ingest"))


ACCEPTED_RECORDS_SQL = f"""WITH {PARSED_LINES}
SELECT * EXCLUDE (is_header) FROM records WHERE NOT is_header"""


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined lines with file ID, raw text and rejection reason, to report upstream."""
    return ingest.read_quarantined(tables.new_workspace(spark, data_dir).run("ingest"))


QUARANTINED_LINES_SQL = f"""WITH {PARSED_LINES}
SELECT line_id, file_id, line_text, outcome AS reason
FROM parsed WHERE NOT is_header AND outcome IN ('bad_shape', 'bad_number')"""


def listing_file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the skipped, rejected (by reason) and accepted lines in each file."""
    parsed_df = deliveries.parse_lines(tables.lines(spark, data_dir), SALE_SCHEMA)
    return deliveries.load_report(parsed_df)


LOAD_REPORT_SQL = f"""WITH {PARSED_LINES}
SELECT file_id, count(*) AS line_count,
       count(*) FILTER (is_header OR outcome = 'skipped') AS skipped,
       count(*) FILTER (NOT is_header AND outcome = 'bad_shape') AS bad_shape,
       count(*) FILTER (NOT is_header AND outcome = 'bad_number') AS bad_number,
       count(*) FILTER (NOT is_header AND outcome = 'accepted') AS accepted
FROM parsed GROUP BY file_id"""


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to detect numeric columns that would load as strings."""
    return deliveries.infer_column_types(
        tables.lines(spark, data_dir), len(SALE_SCHEMA)
    )


COLUMN_TYPES_SQL = f"""WITH {PARSED_LINES},
counted AS (
  SELECT file_id, column_position::INTEGER AS column_position, count(*) AS n,
         count(*) - count(f) AS missing_count,
         count(*) FILTER (f SIMILAR TO '-?[0-9]{{1,15}}') AS integer_count,
         count(*) FILTER (f SIMILAR TO {_NUMBER} AND contains(f, '.')) AS decimal_count,
         count(*) FILTER (f NOT SIMILAR TO {_NUMBER}) AS text_count
  FROM (SELECT file_id, unnest(c) AS f, generate_subscripts(c, 1) AS column_position
        FROM cells WHERE NOT is_header)
  GROUP BY ALL)
SELECT file_id, column_position,
       CASE WHEN text_count > 0 THEN 'string' WHEN integer_count = n THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       missing_count, integer_count, decimal_count, text_count
FROM counted"""


def export_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw sales to CSV with a header and read them back, preserving all values."""
    with tables.new_folder(spark, "export").publish() as output:
        return output.write_csv("sales", tables.sales(spark, data_dir))


EXPORTED_SALES_SQL = f"WITH {tables.SALES} SELECT * FROM sales"


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw sales through CSV with a header, using declared and inferred schemas."""
    csv_dir = new_scratch_path(spark, "sales-csv")
    write_csv(tables.sales(spark, data_dir).select(ROW_ID, *SALE_SCHEMA.names), csv_dir)

    def read_sales(schema_mode: str) -> DataFrame:
        df = CsvFormat(schema_mode).read(spark, csv_dir, SALE_SCHEMA)
        return df.select(
            F.lit(schema_mode).alias("reading"),
            ROW_ID,
            *(F.col(field.name).cast(field.dataType) for field in SALE_SCHEMA),
            F.lit(",".join(numeric_columns(df))).alias("numeric_columns"),
        )

    return union_all(map(read_sales, ("declared", "inferred")))


_NULL_MARKER_REPLACEMENTS = ", ".join(
    f"if({name} IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, {name}) AS {name}"
    for name in ("car_name", "fuel_type", "selling_type", "transmission")
)
CSV_READINGS_SQL = f"""WITH {tables.SALES}
SELECT *, 'car_year,selling_price,present_price,driven_kms,owners' AS numeric_columns
FROM (SELECT 'declared' AS reading, * FROM sales
      UNION ALL SELECT 'inferred', * REPLACE ({_NULL_MARKER_REPLACEMENTS}) FROM sales)"""
