"""Specification of a model's target and feature columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ROW_ID


@dataclass(frozen=True)
class FeatureSpec:
    """The target column and the numeric and categorical feature columns of a regression model."""

    target: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    def __post_init__(self) -> None:
        # Spark resolves column names case-insensitively, so these checks must too.
        names = [name.lower() for name in self.inputs]
        if self.target.lower() in names:
            raise ValueError(
                f"{self.target} is the target and would leak the answer as an input."
            )
        if not names or len(set(names)) < len(names):
            raise ValueError(
                "A model needs at least one input, and each input only once."
            )

    @property
    def inputs(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)


def select_features(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Select the row ID, features and target, dropping rows with a null target."""
    return df.filter(F.col(spec.target).isNotNull()).select(
        ROW_ID, *spec.inputs, spec.target
    )
