"""Read-only profiling and data quality queries on raw tables, including duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import cleaning, duplicates, ordering, profiling, quality
from forecourt.plans import tables
from forecourt.plans.tables import RECORD, SALES, unpivot_numeric_sql
from forecourt.sources.tables import read_table
from forecourt.vehicles import AMOUNTS, EXPECTED_VALUES, SALE_SCHEMA

_NUMERIC_COLUMNS = "car_year, selling_price, present_price, driven_kms, owners"


def _profile_sql(table: str, column_types: dict[str, str]) -> str:
    def build_column_sql(position: int, name: str, data_type: str) -> str:
        is_numeric = data_type in ("int", "bigint", "double")
        value = f"if(isnan({name}), NULL, {name})" if data_type == "double" else name
        as_double = f"{value}::DOUBLE" if is_numeric else "NULL::DOUBLE"
        formatted = (
            f"strftime({name}, '%Y-%m-%d %H:%M:%S')"
            if data_type == "timestamp"
            else name
        )
        mode_sql = f"""(SELECT {formatted} FROM {table} WHERE {name} IS NOT NULL
                   GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1)"""
        return f"""
  SELECT '{name}' AS column_name, {position} AS column_position, '{data_type}' AS data_type,
         {is_numeric} AS is_numeric, count(*) AS row_count,
         count(*) - (SELECT count(*) FROM distinct_rows) AS surplus_rows,
         count(*) - count({value}) AS null_count, count(DISTINCT {value}) AS distinct_count,
         CASE WHEN {is_numeric} THEN count(*) FILTER ({as_double} < 0) END AS negative_count,
         avg({as_double}) AS mean, stddev_samp({as_double}) AS std, min({as_double}) AS min_value,
         quantile_cont({as_double}, 0.25) AS q1, quantile_cont({as_double}, 0.5) AS median,
         quantile_cont({as_double}, 0.75) AS q3, max({as_double}) AS max_value,
         {"NULL::VARCHAR" if is_numeric else mode_sql} AS top_value
  FROM {table}"""

    selects = (
        build_column_sql(i, *item)
        for i, item in enumerate(column_types.items(), start=1)
    )
    return f"""distinct_rows AS (SELECT DISTINCT {", ".join(column_types)} FROM {table}),
profile AS ({" UNION ALL ".join(selects)})"""


_SALE_TYPES = {field.name: field.dataType.simpleString() for field in SALE_SCHEMA}
_SALES_PROFILE = f"{SALES}, {_profile_sql('sales', _SALE_TYPES)}"


def inspect_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inspection job on the raw sales and return the column profiles."""
    profile_df = tables.new_workspace(spark, data_dir).run("inspect").read("columns")
    return profile_df.drop("is_numeric", "top_value")


SALES_PROFILE_SQL = (
    f"WITH {_SALES_PROFILE} SELECT * EXCLUDE (is_numeric, top_value) FROM profile"
)


def profile_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ``lineitem``, which has a different schema, choosing statistics by column type."""
    df = profiling.full_profile(read_table(spark, data_dir, "lineitem")).columns
    return df.drop(
        "data_type", "negative_count", "std", "min_value", "q1", "q3", "max_value"
    )


_ORDER_LINE_TYPES = {
    **dict.fromkeys(("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"), "bigint"),
    **dict.fromkeys(("l_quantity", "l_extendedprice", "l_discount", "l_tax"), "double"),
    **dict.fromkeys(("l_returnflag", "l_linestatus"), "string"),
    "l_shipdate": "timestamp",
}
ORDER_LINES_PROFILE_SQL = f"""WITH {_profile_sql("lineitem", _ORDER_LINE_TYPES)}
SELECT column_name, column_position, is_numeric, row_count, surplus_rows, null_count,
       distinct_count, mean, median, top_value
FROM profile"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape, types and null counts of the raw sales in one scan, without a shuffle."""
    return profiling.table_profile(tables.sales(spark, data_dir))


TABLE_PROFILE_SQL = f"""WITH {_SALES_PROFILE}
SELECT column_name, column_position, data_type, is_numeric, row_count, 9 AS column_count, null_count
FROM profile"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the raw sales, per column and in total."""
    return profiling.null_counts(tables.sales(spark, data_dir))


NULL_COUNTS_SQL = f"""WITH {_SALES_PROFILE}
SELECT column_name, null_count, (sum(null_count) OVER ())::BIGINT AS missing_cells FROM profile"""


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count for each column of the raw sales."""
    return profiling.cardinality(tables.sales(spark, data_dir))


CARDINALITY_SQL = (
    f"WITH {_SALES_PROFILE} SELECT column_name, distinct_count FROM profile"
)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, range and exact quartiles for each numeric raw sales column."""
    return profiling.describe_numeric(tables.sales(spark, data_dir))


NUMERIC_SUMMARY_SQL = f"""WITH {_SALES_PROFILE}
SELECT column_name, row_count - null_count AS value_count, distinct_count, negative_count, mean,
       std, min_value, q1, median, q3, max_value
FROM profile WHERE is_numeric"""


def range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric summary statistics that can be computed in a single scan."""
    return profiling.range_summary(tables.sales(spark, data_dir))


RANGE_SUMMARY_SQL = f"""WITH {SALES}
SELECT column_name, count(v) AS value_count, count(*) FILTER (v < 0) AS negative_count,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean, stddev_samp(v) AS std
FROM {unpivot_numeric_sql("sales", _NUMERIC_COLUMNS)} GROUP BY ALL"""


def first_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw sales by row ID, regardless of storage order."""
    return ordering.head(tables.sales(spark, data_dir))


FIRST_SALES_SQL = f"WITH {SALES} SELECT * FROM sales ORDER BY row_id LIMIT 5"


def label_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each string column, ranked by descending frequency."""
    return profiling.value_counts(tables.sales(spark, data_dir))


LABEL_COUNTS_SQL = f"""WITH {SALES}
SELECT column_name, label, count(*) AS row_count,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label) AS frequency_rank
FROM sales UNPIVOT (label FOR column_name IN (car_name, fuel_type, selling_type, transmission))
GROUP BY column_name, label"""


def column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct values of the categorical columns and ``owners``, flagging unexpected ones."""
    return profiling.check_domains(tables.sales(spark, data_dir), EXPECTED_VALUES)


COLUMN_DOMAINS_SQL = f"""WITH {SALES},
domains AS (
  SELECT column_name, label, min(row_id) AS first_row_id
  FROM (SELECT * REPLACE (owners::VARCHAR AS owners) FROM sales)
  UNPIVOT (label FOR column_name IN (fuel_type, selling_type, transmission, owners))
  GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY first_row_id) AS seen_rank,
       row_number() OVER (
         PARTITION BY column_name
         ORDER BY CASE WHEN column_name = 'owners' THEN label::BIGINT END, label) AS sorted_rank,
       CASE column_name WHEN 'fuel_type' THEN label IN ('Petrol', 'Diesel', 'CNG')
                        WHEN 'selling_type' THEN label IN ('Dealer', 'Individual')
                        WHEN 'transmission' THEN label IN ('Manual', 'Automatic')
                        ELSE label IN ('0', '1', '2', '3') END AS expected
FROM domains"""


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the groups of duplicate sales and the rows that deduplication would remove."""
    return duplicates.duplicate_count(tables.sales(spark, data_dir))


DUPLICATE_COUNT_SQL = f"""WITH {SALES}
SELECT count(*) AS repeated_records, coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows
FROM (SELECT count(*) AS copies FROM sales GROUP BY {RECORD} HAVING copies > 1)"""


def duplicate_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows in each group of duplicate sales, sorted for auditing."""
    return duplicates.duplicate_rows(tables.sales(spark, data_dir))


DUPLICATE_ROWS_SQL = f"""WITH {SALES},
members AS (
  SELECT *, count(*) OVER same AS copies, min(row_id) OVER same AS first_row_id
  FROM sales WINDOW same AS (PARTITION BY {RECORD}))
SELECT row_id, row_number() OVER (ORDER BY {RECORD}, row_id) AS sort_position, first_row_id,
       copies, {RECORD}
FROM members WHERE copies > 1"""


def audit_unusual_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and anomalous values after median imputation, as the cleaning job does."""
    imputed_df = cleaning.impute_median(
        tables.sales(spark, data_dir), ["car_year", *AMOUNTS]
    )
    return quality.audit_sales(imputed_df)


VALUE_AUDIT_SQL = f"""WITH {SALES},
filled AS (
  SELECT coalesce(car_year, median(car_year) OVER ()) AS car_year,
         coalesce(selling_price, median(selling_price) OVER ()) AS selling_price,
         coalesce(present_price, median(present_price) OVER ()) AS present_price,
         coalesce(driven_kms, median(driven_kms) OVER ()) AS driven_kms
  FROM sales),
amounts AS (
  SELECT *, avg(v) OVER c + 3 * stddev_samp(v) OVER c AS threshold
  FROM {unpivot_numeric_sql("filled", "selling_price, present_price, driven_kms")}
  WINDOW c AS (PARTITION BY column_name)),
checks(check_name, column_name, threshold, row_count) AS (
  SELECT 'negative', column_name, 0, count(*) FILTER (v < 0) FROM amounts GROUP BY column_name
  UNION ALL SELECT 'outlier', column_name, max(threshold), count(*) FILTER (v > threshold)
            FROM amounts GROUP BY column_name
  UNION ALL SELECT 'future_year', 'car_year', 2026, count(*) FILTER (car_year > 2026) FROM filled
  UNION ALL SELECT 'above_showroom', 'selling_price', NULL,
                   count(*) FILTER (selling_price > present_price) FROM filled)
SELECT *, check_name IN ('negative', 'future_year') AND row_count > 0 AS impossible FROM checks"""


def unusual_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that fail a quality check, with all reasons, for review rather than deletion."""
    return quality.unusual_sales(tables.sales(spark, data_dir))


def _outlier_sql(column: str) -> str:
    return f"({column} > avg({column}) OVER () + 3 * stddev_samp({column}) OVER ()) IS TRUE"


UNUSUAL_ROWS_SQL = f"""WITH {SALES},
flags AS (
  SELECT row_id, (least(selling_price, present_price, driven_kms) < 0) IS TRUE AS negative_value,
         (car_year > 2026) IS TRUE AS future_year,
         (selling_price > present_price) IS TRUE AS above_showroom,
         {_outlier_sql("selling_price")} AS selling_outlier,
         {_outlier_sql("present_price")} AS present_outlier,
         {_outlier_sql("driven_kms")} AS kms_outlier
  FROM sales)
SELECT * FROM flags
WHERE negative_value OR future_year OR above_showroom
   OR selling_outlier OR present_outlier OR kms_outlier"""


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicle names that differ only in case or whitespace, inflating the distinct count."""
    return quality.spelling_variants(tables.sales(spark, data_dir), "car_name")


SPELLING_VARIANTS_SQL = r"""WITH counted AS (
  SELECT car_name,
         trim(regexp_replace(lower(car_name), '[ \t\n\r\x{A0}]+', ' ', 'g'), ' ') AS plain_name,
         count(*) AS row_count
  FROM listings WHERE car_name IS NOT NULL GROUP BY car_name)
SELECT *, count(*) OVER (PARTITION BY plain_name) AS spellings,
       first(car_name) OVER (PARTITION BY plain_name ORDER BY row_count DESC, car_name)
         AS usual_name
FROM counted QUALIFY spellings > 1"""
