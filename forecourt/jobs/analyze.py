"""Explain the saved model from its stored outputs, and write the insight and model reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import stats
from forecourt.functions.columns import data_columns, unpivot_columns, union_all
from forecourt.jobs import reports
from forecourt.jobs.features import read_features, get_table_name
from forecourt.jobs.train import (
    COMPARISON,
    MODEL,
    PREDICTIONS,
    saved_model,
    load_saved_spec,
)
from forecourt.models.explain import feature_importance, top_features
from forecourt.models.spec import FeatureSpec
from forecourt.operators import evaluation
from forecourt.operators.ordering import top_k_per_group
from forecourt.operators.relationships import scatter_grid, target_correlations
from forecourt.operators.segments import category_summary
from forecourt.runtime import run_concurrently
from forecourt.sources.versions import Output

IMPORTANCE = "feature_importance"
CATEGORY_PRICES = "category_prices"
INSIGHT_REPORT, MODEL_REPORT = REPORTS = "business_insights.txt", "model_report.txt"

# Maximum labels reported per column, most frequent first. The rest are summarized in one line.
LABELS_IN_REPORTS = 50


def run(out: Output, features: Output, train: Output) -> None:
    """Build the analysis tables and reports from the saved model and tables, without refitting."""
    feature_df = read_features(features)
    spec = load_saved_spec(train)
    comparison = train.read(COMPARISON)
    predictions = train.read(PREDICTIONS)
    # A random forest is slow to load, so build the tables that don't depend on it concurrently.
    out.write_reports(
        feature_importance=lambda: feature_importance(saved_model(train), feature_df),
        category_prices=lambda: category_summary(
            feature_df, spec.categorical, spec.target
        ),
        correlations=lambda: target_correlations(feature_df, spec.numeric, spec.target),
        market=lambda: feature_df.agg(
            F.count("*").alias("row_count"),
            F.avg(spec.target).alias("mean"),
            stats.skewness(spec.target).alias("skewness"),
        ),
        chosen_model=lambda: evaluation.best_model_near_tie(comparison),
        accuracy=lambda: evaluation.regression_metrics(predictions),
        largest_errors=lambda: evaluation.largest_errors(predictions),
        error_histogram=lambda: evaluation.error_distribution(predictions),
        error_density=lambda: evaluation.error_density(predictions),
        actual_vs_predicted=lambda: scatter_grid(
            predictions, {evaluation.ACTUAL: None}, evaluation.PREDICTED
        ),
    )
    findings, _ = run_concurrently(
        out.spark,
        lambda: _collect_findings(out, features, train, spec),
        lambda: out.write_csv(
            "facts", build_insight_facts(out, comparison, spec.target)
        ),
    )
    out.write_text(INSIGHT_REPORT, reports.insight_report(findings))
    other_outputs = [
        o
        for o in list_output_statuses(features, train, out)
        if o.name != "model_report"
    ]
    out.write_text(MODEL_REPORT, reports.render_model_report(findings, other_outputs))
    for name in (*out.tables, *REPORTS):
        out.locate(name)


def list_output_statuses(
    features: Output, train: Output, analysis: Output
) -> list[reports.OutputStatus]:
    """List the expected artifacts of the three jobs and whether each currently exists."""
    artifacts = {
        "feature_table": (features, get_table_name(features)),
        "model_comparison": (train, COMPARISON),
        "saved_model": (train, MODEL),
        "test_predictions": (train, PREDICTIONS),
        "feature_importance": (analysis, IMPORTANCE),
        "category_prices": (analysis, CATEGORY_PRICES),
        "insight_report": (analysis, INSIGHT_REPORT),
        "model_report": (analysis, MODEL_REPORT),
    }
    return [
        reports.OutputStatus(name, f"{output.path}/{artifact}", output.has(artifact))
        for name, (output, artifact) in artifacts.items()
    ]


def build_insight_facts(
    analysis: Output, comparison: DataFrame, target: str
) -> DataFrame:
    """Return the report metrics in long format: ``section``, ``subject`` and ``fact_value``."""

    def build_section(
        name: str, df: DataFrame, subject: Column, value_column: str
    ) -> DataFrame:
        return df.select(F.lit(name), subject, value_column).toDF(
            "section", "subject", "fact_value"
        )

    def unpivot_section(name: str, df: DataFrame, *columns: str) -> DataFrame:
        return build_section(
            name, unpivot_columns(df, columns, "double"), F.col("column_name"), "value"
        )

    indicator_name = F.concat_ws("_", "variable", "category")
    return union_all(
        [
            unpivot_section(
                "split", comparison.filter("is_best"), "train_rows", "test_rows"
            ),
            unpivot_section(
                "accuracy",
                analysis.read("accuracy"),
                "mae",
                "rmse",
                "r2",
                "max_abs_error",
            ),
            build_section(
                "importance", analysis.read(IMPORTANCE), F.col("feature"), "importance"
            ),
            build_section(
                "correlation",
                analysis.read("correlations"),
                F.col("column_name"),
                "pearson",
            ),
            build_section(
                "mean_price",
                analysis.read(CATEGORY_PRICES),
                indicator_name,
                f"average_{target}",
            ),
        ]
    )


def _collect_findings(
    analysis: Output, features: Output, train: Output, spec: FeatureSpec
) -> reports.Findings:
    categories = analysis.read(CATEGORY_PRICES)
    sort_keys = [F.desc("row_count"), "category"]
    top_labels = top_k_per_group(
        categories, ["variable"], sort_keys, LABELS_IN_REPORTS, "size_rank"
    )
    label_totals = categories.groupBy("variable").agg(
        F.count("*").alias("labels"),
        F.sum("row_count").alias("sales"),
        F.count_if(F.col("row_count") < reports.SMALL_SAMPLE_THRESHOLD).alias(
            "thin_labels"
        ),
    )
    actions = {
        "market": analysis.read("market").first,
        "choice": analysis.read("chosen_model").first,
        "accuracy": analysis.read("accuracy").first,
        "comparison": train.read(COMPARISON).collect,
        "top_features": top_features(analysis.read(IMPORTANCE)).collect,
        "correlations": analysis.read("correlations").collect,
        "categories": top_labels.collect,
        "label_totals": label_totals.orderBy("variable").collect,
        "largest_errors": analysis.read("largest_errors").collect,
    }
    results = dict(
        zip(actions, run_concurrently(analysis.spark, *actions.values()), strict=True)
    )
    columns = data_columns(read_features(features))
    return reports.Findings(spec, columns, features.notes, train.notes, **results)
