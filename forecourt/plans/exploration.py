"""Exploratory market analysis queries. Sales are deduplicated unless otherwise noted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.columns import ROW_ID, numeric_columns
from forecourt.jobs.explore import MAX_PLOT_POINTS
from forecourt.operators import distributions, profiling, relationships, segments
from forecourt.plans import tables
from forecourt.plans.tables import (
    FEATURES,
    SALES,
    unpivot_labels_sql,
    unpivot_numeric_sql,
    pearson_sql,
)
from forecourt.sources.tables import read_table
from forecourt.vehicles import (
    AMOUNTS,
    CATEGORIES,
    NUMERIC_FEATURES,
    PRICE,
    SCATTER_CHARTS,
)

_SCATTER_COLUMNS = (
    ROW_ID,
    PRICE,
    *SCATTER_CHARTS,
    *filter(None, SCATTER_CHARTS.values()),
)

_FEATURE_VALUES = unpivot_numeric_sql(
    "features", ", ".join(NUMERIC_FEATURES), keep=PRICE
)
_PRICES = f"""{FEATURES},
prices AS (SELECT selling_price AS v FROM features WHERE v IS NOT NULL),
bounds AS (
  SELECT min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(nullif(count(*), 0), -0.2) AS h
  FROM prices)"""
_BOXES = f"""{FEATURES},
quartiles AS (
  SELECT variable, category, row_id, selling_price AS v, quantile_cont(v, 0.25) OVER box AS q1,
         quantile_cont(v, 0.5) OVER box AS median, quantile_cont(v, 0.75) OVER box AS q3
  FROM {unpivot_labels_sql("features")} WHERE v IS NOT NULL
  WINDOW box AS (PARTITION BY variable, category)),
boxes AS (
  SELECT *, CASE WHEN v < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
                 WHEN v > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
  FROM quartiles)"""
_POINTS = f"""{FEATURES},
charts(x_column, row_id, x, y, hue) AS (
  SELECT 'present_price', row_id, present_price, selling_price, transmission FROM features
  UNION ALL SELECT 'car_age', row_id, car_age, selling_price, fuel_type FROM features
  UNION ALL SELECT 'driven_kms', row_id, driven_kms, selling_price, 'all' FROM features),
points AS (SELECT * FROM charts WHERE x IS NOT NULL AND y IS NOT NULL AND hue IS NOT NULL)"""
_SHAPE = """count(*) AS value_count, avg(v) AS mean, median(v) AS median,
       CASE WHEN min(v) < max(v) THEN skewness(v) END AS skewness, max(t) AS threshold,
       CASE WHEN min(v) < max(v) THEN count(*) FILTER (v > t) ELSE 0 END AS outlier_count"""


def explore_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, run the exploration job on it and return the market summary."""
    workspace = tables.workspace_with_features(spark, data_dir)
    return workspace.run("explore").read("market_facts")


MARKET_FACTS_SQL = f"""WITH {_PRICES}
SELECT 'size' AS section, 'listings' AS subject, 'rows' AS metric, count(*)::DOUBLE AS fact_value
FROM features
UNION ALL SELECT 'distribution', 'selling_price', unnest(['mean', 'median', 'skewness']),
                 unnest([avg(v), median(v), CASE WHEN min(v) < max(v) THEN skewness(v) END])
          FROM prices
UNION ALL SELECT 'correlation', column_name, 'pearson', {pearson_sql("v", "kept")}
          FROM {unpivot_numeric_sql("features", "present_price, driven_kms, car_age", keep=PRICE)}
          GROUP BY column_name
UNION ALL SELECT 'extreme', column_name, 'max', max(v)
          FROM {unpivot_numeric_sql("features", ", ".join(AMOUNTS))} GROUP BY column_name
UNION ALL SELECT variable, category, unnest(['mean_price', 'rows']),
                 unnest([avg(selling_price), count(*)])
          FROM {unpivot_labels_sql("features")} GROUP BY variable, category"""


def feature_scale_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each numeric feature's range, spread and price correlation for feature selection."""
    return relationships.scale_report(
        tables.features(spark, data_dir), NUMERIC_FEATURES, PRICE
    )


FEATURE_SCALES_SQL = f"""WITH {FEATURES}
SELECT column_name AS feature, count(v) AS value_count, count(*) FILTER (v < 0) AS negative_count,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean, stddev_samp(v) AS std,
       {pearson_sql("v", "kept")} AS target_correlation
FROM {_FEATURE_VALUES} GROUP BY column_name"""


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each numeric feature with the selling price."""
    features = tables.features(spark, data_dir)
    return relationships.target_correlations(features, NUMERIC_FEATURES, PRICE)


PRICE_CORRELATIONS_SQL = f"""WITH {FEATURES}
SELECT column_name, {pearson_sql("v", "kept")} AS pearson
FROM {_FEATURE_VALUES} GROUP BY column_name"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of the feature table."""
    features = tables.features(spark, data_dir)
    return relationships.correlation_matrix(features, numeric_columns(features))


CORRELATION_MATRIX_SQL = f"""WITH {FEATURES},
numbers AS (FROM {unpivot_numeric_sql("features", ", ".join((*NUMERIC_FEATURES, PRICE)), keep=ROW_ID)})
SELECT x.column_name AS x_column, y.column_name AS y_column, count(x.v * y.v) AS pair_count,
       {pearson_sql("x.v", "y.v")} AS pearson
FROM numbers x JOIN numbers y ON x.kept IS NOT DISTINCT FROM y.kept GROUP BY 1, 2"""


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, skewness and high outlier count of the selling price."""
    return distributions.distribution_shape(
        tables.materialized_features(spark, data_dir, PRICE), PRICE
    )


PRICE_DISTRIBUTION_SQL = f"""WITH {_PRICES}
SELECT {_SHAPE} FROM (SELECT v, avg(v) OVER () + 3 * stddev_samp(v) OVER () AS t FROM prices)"""


def event_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the value distribution per event type (non-vehicle data), including duplicates."""
    events = read_table(spark, data_dir, "events").filter("event_type IS NOT NULL")
    return distributions.distribution_shape(events, "value", ["event_type"])


EVENT_DISTRIBUTION_SQL = f"""SELECT event_type, {_SHAPE}
FROM (SELECT event_type, value AS v, avg(v) OVER kind + 3 * stddev_samp(v) OVER kind AS t
      FROM events WHERE event_type IS NOT NULL AND isfinite(value)
      WINDOW kind AS (PARTITION BY event_type))
GROUP BY event_type"""


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales in 25 equal-width selling price bins."""
    return distributions.histogram(
        tables.materialized_features(spark, data_dir, PRICE), PRICE
    )


PRICE_HISTOGRAM_SQL = f"""WITH {_PRICES},
bins AS (
  SELECT lo, hi, unnest(range(CASE WHEN lo < hi THEN 25 WHEN lo = hi THEN 1 END)) AS bin
  FROM bounds)
SELECT bin::INTEGER AS bin, lo + bin * (hi - lo) / 25 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 25 AS bin_high,
       (SELECT count(*) FROM prices
        WHERE lo = hi OR least(24, floor((v - lo) / (hi - lo) * 25)) = bin) AS row_count
FROM bins"""


def price_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the selling price, scaled to overlay its histogram."""
    curve = distributions.density_curve(
        tables.materialized_features(spark, data_dir, PRICE), PRICE
    )
    return curve.withColumnRenamed("value", "price")


PRICE_DENSITY_SQL = f"""WITH {_PRICES},
grid AS (SELECT *, unnest(range(200)) AS i FROM bounds WHERE lo < hi),
curve AS (
  SELECT i, lo + i * (hi - lo) / 199 AS price,
         (SELECT sum(exp(-0.5 * pow((lo + i * (hi - lo) / 199 - v) / h, 2))) FROM prices)
           / sqrt(2 * pi()) * (hi - lo) / (25 * h) AS density
  FROM grid)
SELECT i::INTEGER AS grid_point, price, CASE WHEN density < 1e-9 THEN 0 ELSE density END AS height
FROM curve"""


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute selling price box plot statistics by fuel, seller type and transmission."""
    features = tables.features(spark, data_dir)
    box_stats = distributions.box_stats(features, CATEGORIES, PRICE)
    return box_stats.withColumnRenamed("value_count", "price_count")


BOX_STATS_SQL = f"""WITH {_BOXES}
SELECT variable, category, count(*) AS price_count, q1, median, q3,
       least(q1, min(v) FILTER (side IS NULL)) AS whisker_low,
       greatest(q3, max(v) FILTER (side IS NULL)) AS whisker_high,
       count(*) FILTER (side = 'low') AS low_outliers,
       count(*) FILTER (side = 'high') AS high_outliers
FROM boxes GROUP BY variable, category, q1, median, q3"""


def price_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced outside the whiskers for their fuel, seller type or transmission."""
    features = tables.materialized_features(spark, data_dir, ROW_ID, PRICE, *CATEGORIES)
    return distributions.box_outliers(features, CATEGORIES, PRICE)


BOX_OUTLIERS_SQL = f"""WITH {_BOXES}
SELECT variable, row_id, category, v AS selling_price, side FROM boxes WHERE side IS NOT NULL"""


def category_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ranked mean prices and sales counts by fuel, seller type and transmission to CSV."""
    summary = segments.ranked_categories(
        tables.features(spark, data_dir), CATEGORIES, PRICE
    )
    with tables.new_folder(spark, "categories").publish() as out:
        return out.write_csv("category_prices", summary)


CATEGORY_PRICES_SQL = f"""WITH {FEATURES}
SELECT variable, category, avg(selling_price) AS average_selling_price, count(*) AS row_count,
       row_number() OVER (
         PARTITION BY variable
         ORDER BY round(avg(selling_price), 9) DESC NULLS LAST, category)::INTEGER AS price_rank
FROM {unpivot_labels_sql("features")} GROUP BY variable, category"""


def price_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean selling price per fuel type, in descending order."""
    return segments.group_means(tables.features(spark, data_dir), "fuel_type", PRICE)


PRICE_BY_FUEL_SQL = f"""WITH {FEATURES}
SELECT fuel_type, avg(selling_price) AS mean FROM features WHERE fuel_type IS NOT NULL GROUP BY 1"""


def automatic_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales of automatics. The filter is pushed down past deduplication to the scan."""
    return segments.filter_segment(
        tables.features(spark, data_dir), transmission="Automatic"
    )


AUTOMATIC_SALES_SQL = (
    f"WITH {FEATURES} SELECT * FROM features WHERE transmission = 'Automatic'"
)


def extreme_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales with the highest selling price, showroom price and distance driven."""
    return profiling.extreme_rows(tables.sales(spark, data_dir), AMOUNTS)


EXTREME_LISTINGS_SQL = f"""WITH {SALES},
numbers AS (FROM {unpivot_numeric_sql("sales", ", ".join(AMOUNTS), keep=ROW_ID)})
SELECT column_name, sales.* FROM numbers JOIN sales ON kept = row_id WHERE v IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY v DESC, row_id) = 1"""


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, size-limited sample for each of the three price scatter plots."""
    features = tables.materialized_features(spark, data_dir, *_SCATTER_COLUMNS)
    return relationships.scatter_points(
        features, SCATTER_CHARTS, PRICE, MAX_PLOT_POINTS
    )


SCATTER_SAMPLE_SQL = f"""WITH {_POINTS}
SELECT x_column, row_id, x, y AS selling_price, hue FROM points
QUALIFY row_number() OVER (PARTITION BY x_column ORDER BY md5('42:' || row_id)) <= 2000"""


def scatter_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin sales into a 2D histogram for each of the three price scatter plots, without sampling."""
    features = tables.materialized_features(spark, data_dir, *_SCATTER_COLUMNS)
    return relationships.scatter_grid(features, SCATTER_CHARTS, PRICE)


SCATTER_GRID_SQL = f"WITH {_POINTS} {tables.GRID_OF_POINTS}"


def segment_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segment size and mean price over a cube of fuel, seller type and transmission."""
    return segments.segment_table(tables.features(spark, data_dir), CATEGORIES, PRICE)


SEGMENT_PRICES_SQL = f"""WITH {FEATURES}
SELECT fuel_type, selling_type, transmission, count(*) AS row_count,
       avg(selling_price) AS mean_price, count(*) / (SELECT count(*) FROM features) AS row_share
FROM features GROUP BY CUBE (fuel_type, selling_type, transmission)
HAVING (grouping(fuel_type) = 1 OR fuel_type IS NOT NULL)
   AND (grouping(selling_type) = 1 OR selling_type IS NOT NULL)
   AND (grouping(transmission) = 1 OR transmission IS NOT NULL) AND count(*) > 0"""


def car_name_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize selling prices by vehicle name, a high-cardinality column the models exclude."""
    return segments.label_price_summary(
        tables.features(spark, data_dir), "car_name", PRICE
    )


NAME_PRICES_SQL = f"""WITH {FEATURES}
SELECT car_name, count(*) AS row_count, count(selling_price) AS price_count,
       avg(selling_price) AS mean_price, median(selling_price) AS median_price,
       min(selling_price) AS min_price, max(selling_price) AS max_price
FROM features WHERE car_name IS NOT NULL GROUP BY car_name"""


def depreciation_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean price and median selling-to-showroom price ratio by fuel and vehicle age."""
    return segments.depreciation(tables.features(spark, data_dir))


DEPRECIATION_SQL = f"""WITH {FEATURES}
SELECT fuel_type, car_age, count(*) AS row_count, avg(selling_price) AS mean_price,
       median(selling_price / present_price) AS median_retained
FROM features
WHERE fuel_type IS NOT NULL AND car_year <= 2026 AND selling_price >= 0 AND present_price > 0
GROUP BY fuel_type, car_age"""
