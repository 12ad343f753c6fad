"""Least-squares regression with an unconstrained intercept and minimum-norm coefficients.

No one-hot column is dropped, so many coefficient vectors fit equally well but give different
predictions for an unseen category. MLlib returns an arbitrary one. The minimum-norm solution is
unique and treats all categories symmetrically, so Spark aggregates the cross products in one pass
and NumPy solves the resulting small system.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import alias_columns
from forecourt.models.encoding import Encoding
from forecourt.operators.evaluation import PREDICTED

# Eigenvalues of the correlation matrix below this are treated as zero.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """A linear model and its preprocessing. Coefficients follow ``encoding.feature_names``."""

    encoding: Encoding
    intercept: float
    coefficients: list[float]

    def transform(self, df: DataFrame, output_col: str = PREDICTED) -> DataFrame:
        """Add an unclipped prediction column computed from the raw input columns."""
        encoding = self.encoding
        weights = F.lit(self.coefficients)
        numeric_terms = (
            encoding.filled(name) * weight
            for name, weight in zip(encoding.spec.numeric, self.coefficients)
        )
        category_terms = (
            F.get(weights, encoding.slot(name)) for name in encoding.spec.categorical
        )
        terms = map(F.zeroifnull, (*numeric_terms, *category_terms))
        return df.withColumn(output_col, sum(terms, F.lit(self.intercept)))


def fit_linear(train_df: DataFrame, encoding: Encoding) -> LinearModel:
    """Fit a linear model on all training rows, without regularization or feature scaling."""
    spec, width = encoding.spec, encoding.width
    # Shift numeric features by their medians to avoid cancellation in the sums of squares.
    offsets = np.zeros(width + 1)
    offsets[: len(spec.numeric)] = [
        encoding.fills[name] or 0.0 for name in spec.numeric
    ]
    gram = _cross_products(train_df, encoding, offsets.tolist())
    row_count, sums = gram[-1, -1], gram[-1, :-1]
    if row_count == 0:
        raise ValueError(f"There are no training rows with a {spec.target}.")
    centred = gram[:-1, :-1] - np.outer(sums, sums / row_count)
    coefficients = _min_norm_solution(centred[:width, :width], centred[:width, width])
    means = offsets + sums / row_count
    intercept = float(means[width] - means[:width] @ coefficients)
    return LinearModel(encoding, intercept, coefficients.tolist())


def _cross_products(
    train_df: DataFrame, encoding: Encoding, offsets: list[float]
) -> np.ndarray:
    """Compute the Gram matrix of the features, the target and a constant 1, in that order."""
    spec, width = encoding.spec, encoding.width
    numeric_cols = {
        position: F.zeroifnull(encoding.filled(name) - offsets[position])
        for position, name in enumerate(spec.numeric)
    } | {width: F.col(spec.target).cast("double")}
    values = {f"value_{position}": value for position, value in numeric_cols.items()}
    slots = {
        f"slot_{index}": encoding.slot(name)
        for index, name in enumerate(spec.categorical)
    }
    # The potentially non-zero terms of a row, as (index, value) pairs of SQL expressions.
    terms = [
        *zip(numeric_cols, values),
        *((slot, "1D") for slot in slots),
        (width + 1, "1D"),
    ]
    entries = ", ".join(
        f"struct({i} AS i, {j} AS j, sum({a} * {b}) AS product)"
        for (i, a), (j, b) in combinations_with_replacement(terms, 2)
    )
    # Rows with the same categories share their one-hot indices, so aggregate before exploding.
    products_df = (
        train_df.select(*alias_columns(values | slots))
        .groupBy(*slots)
        .agg(F.expr(f"inline(array({entries}))"))
        .dropna(subset=["i", "j", "product"])
        .groupBy("i", "j")
        .agg(F.sum("product"))
    )
    gram = np.zeros((width + 2, width + 2))
    for i, j, total in products_df.collect():
        gram[i, j] = gram[j, i] = total
    return gram


def _min_norm_solution(covariance: np.ndarray, target_cov: np.ndarray) -> np.ndarray:
    """Solve the normal equations. Constant features get a coefficient of exactly 0."""
    solution = np.zeros(len(target_cov))
    varying = np.diag(covariance) > 0
    # Kilometres and one-hot features differ by orders of magnitude, so standardize to find the rank.
    scale = np.sqrt(np.diag(covariance)[varying])
    eigvals, eigvecs = np.linalg.eigh(
        covariance[np.ix_(varying, varying)] / np.outer(scale, scale)
    )
    eigvecs = eigvecs / scale[:, None]
    nonzero = eigvals > _RANK_TOLERANCE
    basis = eigvecs[:, nonzero]
    coefficients = basis @ (basis.T @ target_cov[varying] / eigvals[nonzero])
    null_basis, _ = np.linalg.qr(eigvecs[:, ~nonzero])
    solution[varying] = coefficients - null_basis @ (null_basis.T @ coefficients)
    return solution
