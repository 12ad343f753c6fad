"""Render the insight and model reports. All figures and conclusions come from ``Findings``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Row

from forecourt.models.spec import FeatureSpec
from forecourt.vehicles import EXCLUDED_FEATURES

# Means computed from fewer sales than this are flagged as unreliable.
SMALL_SAMPLE_THRESHOLD = 30
# Minimum absolute correlation for each strength label.
CORRELATION_STRENGTHS = ((0.7, "strong"), (0.3, "moderate"), (0.1, "weak"))


class OutputStatus(NamedTuple):
    name: str
    location: str
    found: bool


@dataclass(frozen=True)
class Findings:
    """Summary rows collected from the analysis tables for use in the reports."""

    spec: FeatureSpec
    columns: list[str]
    preparation: Mapping[str, Any]
    training: Mapping[str, Any]
    market: Row
    choice: Row
    accuracy: Row
    comparison: list[Row]
    top_features: list[Row]
    correlations: list[Row]
    categories: list[Row]
    label_totals: list[Row]
    largest_errors: list[Row]


def insight_report(findings: Findings) -> str:
    """Render the dealer-facing report of insights from the data and the model."""
    accuracy = findings.accuracy
    return _render_document(
        "Used-vehicle prices: business insights",
        {
            "Best model": [
                f"{findings.choice.chosen_model} prices unseen sales best "
                f"of the {len(findings.comparison)} tried.",
                _format_metrics(accuracy),
            ],
            "What moves the price most": map(
                _format_feature, findings.top_features[:5]
            ),
            "Numeric inputs and the price": map(
                _format_correlation, findings.correlations
            ),
            "Prices by category": _format_categories(findings),
            "Accuracy": [
                f"Over {accuracy.pair_count:,} held-out sales the model is off by "
                f"{_format_lakh(accuracy.mae)} on average and by {_format_lakh(accuracy.max_abs_error)} at worst."
            ],
            "Using these results": _format_recommendations(findings),
            "Limits": _format_limitations(findings),
        },
    )


def render_model_report(findings: Findings, outputs: Iterable[OutputStatus]) -> str:
    """Render the technical report on model training and performance."""
    spec = findings.spec
    split_sizes = findings.comparison[0]
    depths = findings.training["depth_limits"]
    source = findings.preparation["source"]
    source_rows = findings.preparation["source_rows"]
    excluded = [
        name for name in findings.columns if name not in (*spec.inputs, spec.target)
    ]
    return _render_document(
        "Used-vehicle prices: model report",
        {
            "Data": [
                f"Source: {source_rows:,} raw sales in {source}.",
                f"{findings.market.row_count:,} distinct sales with {len(findings.columns)} columns.",
                f"Target: {spec.target}, with mean {_format_lakh(findings.market.mean)} "
                f"and skewness {_format_number(findings.market.skewness, '.2f')}.",
                f"Numeric inputs: {', '.join(spec.numeric)}.",
                f"Categorical inputs, one indicator per label: {', '.join(spec.categorical)}.",
                *(
                    f"{c} is left out: {EXCLUDED_FEATURES.get(c, 'it was not chosen')}."
                    for c in excluded
                ),
            ],
            "Labels": _format_categories(findings),
            "Split": [
                f"{split_sizes.train_rows:,} training and {split_sizes.test_rows:,} test sales, "
                f"drawn with seed {findings.training['seed']}.",
                "Fill values, labels and models were learned from the training sales alone.",
            ],
            "Models tried": [
                *(
                    f"{row.model_name}: {_format_metrics(row)}"
                    for row in findings.comparison
                ),
                *(
                    f"{name} had a depth limit of {depth}."
                    for name, depth in depths.items()
                ),
            ],
            "Best model": [
                f"{findings.choice.chosen_model}, by highest R2 and then lowest RMSE."
            ],
            "Most important features": map(_format_feature, findings.top_features),
            "Correlations with the target": map(
                _format_correlation, findings.correlations
            ),
            "Largest errors": map(
                _format_prediction_error,
                sorted(findings.largest_errors, key=lambda r: r.error_rank),
            ),
            "Outputs produced": [
                *map(_format_output_status, outputs),
                "model_report: this file.",
            ],
            "Limits": _format_limitations(findings),
        },
    )


def _render_document(title: str, sections: Mapping[str, Iterable[str]]) -> str:
    lines = [title, "=" * len(title)]
    for heading, items in sections.items():
        lines += ["", heading, "-" * len(heading), *(f"- {item}" for item in items)]
    return "\n".join(lines) + "\n"


def _format_number(value: float | None, format_spec: str) -> str:
    return "undefined" if value is None else format(value, format_spec)


def _format_lakh(value: float | None) -> str:
    return "undefined" if value is None else f"{value:.2f} lakh"


def _format_metrics(row: Row) -> str:
    return f"R2 {_format_number(row.r2, '.4f')}, MAE {_format_lakh(row.mae)}, RMSE {_format_lakh(row.rmse)}."


def _format_feature(row: Row) -> str:
    direction = f", {row.direction}" if "direction" in row else ""
    return f"{row.feature!r}: importance {_format_number(row.importance, '.4f')}{direction}."


def _classify_correlation(pearson: float | None) -> str | None:
    return next(
        (
            label
            for threshold, label in CORRELATION_STRENGTHS
            if abs(pearson or 0) >= threshold
        ),
        None,
    )


def _format_correlation(row: Row) -> str:
    description = "no clear link with the price on its own"
    if strength := _classify_correlation(row.pearson):
        description = (
            f"a {strength} link with {'higher' if row.pearson > 0 else 'lower'} prices"
        )
    return f"{row.column_name}: {_format_number(row.pearson, '+.2f')}, {description}."


def _get_top_categories(findings: Findings, variable: str) -> list[Row]:
    categories = (row for row in findings.categories if row.variable == variable)
    return sorted(categories, key=lambda row: row.size_rank)


def _format_categories(findings: Findings) -> Iterable[str]:
    for total in findings.label_totals:
        top_categories = _get_top_categories(findings, total.variable)
        yield from (_format_category(row, findings.spec) for row in top_categories)
        if other_labels := total.labels - len(top_categories):
            other_sales = total.sales - sum(row.row_count for row in top_categories)
            yield f"{total.variable}: {other_labels:,} rarer labels with {other_sales:,} sales between them."


def _format_output_status(item: OutputStatus) -> str:
    return f"{item.name}: {'' if item.found else 'MISSING from '}{item.location}."


def _format_category(row: Row, spec: FeatureSpec) -> str:
    caveat = ", too few to rely on" if row.row_count < SMALL_SAMPLE_THRESHOLD else ""
    mean = _format_lakh(row[f"average_{spec.target}"])
    return f"{row.variable} {row.category!r}: mean {mean} over {row.row_count:,} sales{caveat}."


def _format_prediction_error(row: Row) -> str:
    actual = _format_lakh(row.actual_price)
    predicted = _format_lakh(row.predicted_price)
    return f"Sale {row.row_id}: sold at {actual}, priced at {predicted}."


def _format_recommendations(findings: Findings) -> Iterable[str]:
    yield f"Start a valuation from {findings.top_features[0].feature!r}, the model's main input."
    yield f"Look again at any asking price more than {_format_lakh(findings.accuracy.mae)} from the estimate."
    for row in findings.correlations:
        if not _classify_correlation(row.pearson):
            yield f"Do not price by {row.column_name} alone."
        elif row.pearson < 0:
            yield f"Expect less as {row.column_name} goes up, and revisit prices when it does."


def _format_limitations(findings: Findings) -> Iterable[str]:
    for total in findings.label_totals:
        if total.thin_labels:
            top_categories = _get_top_categories(findings, total.variable)
            rare_labels = [
                repr(row.category)
                for row in top_categories
                if row.row_count < SMALL_SAMPLE_THRESHOLD
            ]
            if unlisted_count := total.thin_labels - len(rare_labels):
                rare_labels.append(
                    f"{unlisted_count:,} that only the category table names"
                )
            yield (
                f"Under {SMALL_SAMPLE_THRESHOLD} sales stand behind {total.thin_labels:,} of the "
                f"{total.labels:,} labels of {total.variable}: {', '.join(rare_labels)}."
            )
    yield f"The model sees only its {len(findings.spec.inputs)} inputs, not condition or location."
    yield "The scores come from one split and would differ somewhat with another."
    yield f"These are associations among {findings.market.row_count:,} sales, not causes."
