"""Queries to split, encode, train, compare and explain. All fit on the training set only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.columns import ROW_ID, union_all
from forecourt.jobs import analyze, spot_check, train, tune
from forecourt.models import encoding, explain, forest_depth, selection
from forecourt.models.scoring import holdout_predictions
from forecourt.models.selection import BOOSTING, FOREST, LINEAR
from forecourt.models.spec import select_features
from forecourt.models.split import SPLIT_NAME, Split, train_test_split
from forecourt.models.trees import TreeModel
from forecourt.operators.evaluation import residuals
from forecourt.plans import tables
from forecourt.plans.tables import FEATURES, SPLIT, unpivot_labels_sql
from forecourt.sources.tables import create_literal_df
from forecourt.vehicles import CATEGORIES, NUMERIC_INPUTS, PRICE, PRICE_SPEC, TREE_BINS

KNOWN_LABELS = f"""{SPLIT},
known AS (
  SELECT variable, list(category ORDER BY category) AS labels,
         first(category ORDER BY n DESC, category) AS fill
  FROM (SELECT variable, category, count(*) AS n FROM {unpivot_labels_sql("train")} GROUP BY ALL)
  GROUP BY variable)"""


def known_labels_sql(name: str) -> str:
    return f"coalesce((SELECT labels FROM known WHERE variable = '{name}'), [])"


def fill_value_sql(name: str) -> str:
    if name in NUMERIC_INPUTS:
        return f"(SELECT median({name}) FROM train)"
    return f"(SELECT fill FROM known WHERE variable = '{name}')"


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven model inputs and the price for deduplicated sales with a non-null price."""
    return select_features(tables.features(spark, data_dir), PRICE_SPEC)


MODEL_INPUTS_SQL = f"""WITH {FEATURES}
SELECT row_id, {", ".join(PRICE_SPEC.inputs)}, selling_price
FROM features WHERE selling_price IS NOT NULL"""


def split_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deduplicated, priced sales to a deterministic, exact 80/20 train/test split."""
    return tables.split(spark, data_dir).rows.select(ROW_ID, SPLIT_NAME)


SPLIT_MEMBERSHIP_SQL = f"WITH {SPLIT} SELECT row_id, split_name FROM split"


def training_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model input's imputation value and its null counts in the train and test sets."""
    return encoding.build_imputation_report(tables.split(spark, data_dir), PRICE_SPEC)


FILL_VALUES_SQL = f"WITH {KNOWN_LABELS}" + " UNION ALL".join(f"""
SELECT '{name}' AS input_name,
       {fill_value_sql(name) if name in NUMERIC_INPUTS else "NULL"} AS numeric_fill,
       {fill_value_sql(name) if name in CATEGORIES else "NULL"} AS label_fill,
       count(*) FILTER (split_name = 'train') AS train_gaps,
       count(*) FILTER (split_name = 'test') AS test_gaps
FROM split WHERE {name} IS NULL""" for name in PRICE_SPEC.inputs)

_SLOTS = {
    "fuel_type": "fuel_slot",
    "selling_type": "seller_slot",
    "transmission": "transmission_slot",
}


def training_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed and encoded feature matrix used for training and evaluation.

    The feature names are stored in the metadata of the ``width`` column.
    """
    split = tables.split(spark, data_dir)
    matrix = encoding.feature_matrix(
        split.rows, encoding.fit_encoding(split.train, PRICE_SPEC)
    )
    slot_cols = (F.col(f"{name}_slot").alias(slot) for name, slot in _SLOTS.items())
    return matrix.select(
        ROW_ID, SPLIT_NAME, PRICE, *NUMERIC_INPUTS, *slot_cols, "width"
    )


def _offset_sql(categories: tuple[str, ...]) -> str:
    return " + ".join(["4", *(f"len({known_labels_sql(name)})" for name in categories)])


_FILLED_NUMBERS = ", ".join(
    f"coalesce({n}, {fill_value_sql(n)}) AS {n}" for n in NUMERIC_INPUTS
)
_LABEL_SLOTS = ", ".join(f"""({_offset_sql(CATEGORIES[:index])} - 1
         + list_position({known_labels_sql(name)}, coalesce({name}, {fill_value_sql(name)})))::INTEGER
        AS {slot}""" for index, (name, slot) in enumerate(_SLOTS.items()))
FEATURE_MATRIX_SQL = f"""WITH {KNOWN_LABELS}
SELECT row_id, split_name, selling_price, {_FILLED_NUMBERS}, {_LABEL_SLOTS},
       ({_offset_sql(CATEGORIES)})::INTEGER AS width
FROM split"""


def linear_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the linear model's holdout predictions to CSV and return them with their residuals."""
    split = tables.split(spark, data_dir)
    predictions = holdout_predictions(tables.linear_model(split), split.test)
    with tables.new_folder(spark, "linear-holdout").publish() as output:
        return residuals(output.write_csv(train.PREDICTIONS, predictions))


def linear_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's linear coefficient, direction and scale-adjusted importance."""
    features = tables.materialized_features(
        spark, data_dir, ROW_ID, *PRICE_SPEC.inputs, PRICE
    )
    model = tables.linear_model(train_test_split(select_features(features, PRICE_SPEC)))
    return _store_importance(explain.linear_importance(model, features))


def top_price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's ten most important features."""
    return explain.top_features(linear_feature_importance(spark, data_dir))


def _store_importance(importance: DataFrame) -> DataFrame:
    with tables.new_folder(importance.sparkSession, "importance").publish() as output:
        output.write_reports(
            feature_importance=lambda: importance,
            top_ten=lambda: explain.top_features(importance),
        )
    return output.read(analyze.IMPORTANCE)


def split_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the linear model's test metrics vary across split seeds 42 to 46."""
    model_df = tables.model_rows(spark, data_dir)
    return selection.split_sensitivity(model_df, PRICE_SPEC, seeds=range(42, 47))


def _fit_trees(split: Split, *model_names: str) -> dict[str, TreeModel]:
    return selection.fit_models(split.train, PRICE_SPEC, model_names, TREE_BINS)


def random_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout prices with a 300-tree random forest.

    The maximum depth is logged and stored in the metadata of the ``predicted_price`` column.
    """
    split = tables.split(spark, data_dir)
    forest = _fit_trees(split, FOREST)[FOREST]
    metadata = {"depth_limit": forest.ensemble.getMaxDepth()}
    return holdout_predictions(forest, split.test).withMetadata(
        "predicted_price", metadata
    )


def forest_error_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test error per depth limit by truncating 300 deep trees at each level."""
    return forest_depth.depth_curve(
        tables.split(spark, data_dir), PRICE_SPEC, TREE_BINS
    )


def gradient_boosting_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout prices with 100 gradient-boosted trees (depth 3, learning rate 0.1)."""
    split = tables.split(spark, data_dir)
    return holdout_predictions(_fit_trees(split, BOOSTING)[BOOSTING], split.test)


def boosting_error_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test error after each of 100 boosting rounds, to check the round count."""
    return selection.boosting_curve(
        tables.split(spark, data_dir), PRICE_SPEC, TREE_BINS
    )


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of both tree models by error reduction."""
    models = _fit_trees(tables.split(spark, data_dir), FOREST, BOOSTING)
    importance = union_all(
        explain.tree_importance(spark, model).select(
            F.lit(name).alias("model_name"), "*"
        )
        for name, model in models.items()
    )
    return _store_importance(importance)


def tune_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation error by depth, ensemble size and learning rate, flagging the best."""
    with tables.new_folder(spark, "tuning").publish() as output:
        tune.search_hyperparameters(output, tables.split(spark, data_dir))
    return output.read("trials")


def train_and_select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, run the training job on it and return the model comparison."""
    workspace = tables.workspace_with_features(spark, data_dir)
    return workspace.run("train").read(train.COMPARISON)


def analyze_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the linear model, run the analysis job on it and return the report facts."""
    workspace = tables.workspace_with_features(spark, data_dir)
    workspace.run("train", models=[LINEAR])
    return workspace.run("analyze").read("facts")


def insight_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all three models and return the lines of the best one's insight and model reports."""
    workspace = tables.workspace_with_features(spark, data_dir)
    workspace.run("train")
    analysis = workspace.run("analyze")
    lines = (
        (name.removesuffix(".txt"), line_number, line)
        for name in analyze.REPORTS
        for line_number, line in enumerate(
            analysis.read_text(name).splitlines(), start=1
        )
    )
    return create_literal_df(
        spark, lines, "report string, line_number int, line_text string"
    )


def model_report_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training and analysis, then list the source, column roles, labels and outputs."""
    workspace = tables.workspace_with_features(spark, data_dir)
    workspace.run("train", models=[LINEAR])
    workspace.run("analyze")
    return workspace.run("inventory").read("inventory")


def retrain_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a linear model, merge the sales updates, retrain and promote the better model."""
    workspace = tables.workspace_with_features(spark, data_dir)
    workspace.run("train", models=[LINEAR])
    workspace.apply_updates(tables.updates(spark, data_dir))
    return workspace.retrain().read("comparison")


def spot_check_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the linear model, and check it prices a more expensive vehicle higher."""
    split = tables.split(spark, data_dir)
    with tables.new_folder(spark, "spot-check").publish() as output:
        spot_check.check_round_trip(output, tables.linear_model(split), split.test)
    return output.read("cases").select(
        "case_name", "estimate", "above_base", "changed_rows"
    )


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven jobs, from raw sales to stored estimates, and return the artifact counts."""
    workspace = tables.new_workspace(spark, data_dir)
    workspace.run_all()
    return workspace.artifact_counts()
