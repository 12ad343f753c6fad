"""Fit any MLlib regressor on the same features as the built-in models, to score or compare."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PredictionModel, Predictor
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.models.encoding import Encoding
from forecourt.operators.evaluation import PREDICTED


@dataclass(frozen=True)
class CandidateModel:
    """A fitted MLlib regressor. Supports ``score`` and ``compare_models``, but not ``save_model``."""

    encoding: Encoding
    fitted: PredictionModel

    def transform(self, df: DataFrame, output_col: str = PREDICTED) -> DataFrame:
        """Encode the raw inputs and add a column with the unclipped prediction."""
        features_df = _with_feature_vector(df, self.encoding)
        return self.fitted.transform(
            features_df, {self.fitted.predictionCol: output_col}
        ).drop("_features")


def fit_candidate(
    train_df: DataFrame, encoding: Encoding, regressor: Predictor
) -> CandidateModel:
    """Fit on all training rows, using imputed, unscaled numeric inputs and one-hot indicators."""
    params = {
        regressor.featuresCol: "_features",
        regressor.labelCol: encoding.spec.target,
    }
    return CandidateModel(
        encoding, regressor.fit(_with_feature_vector(train_df, encoding), params)
    )


def _with_feature_vector(df: DataFrame, encoding: Encoding) -> DataFrame:
    numeric_features = F.array(
        *(F.zeroifnull(encoding.filled(name)) for name in encoding.spec.numeric)
    )
    feature_arrays = (
        numeric_features,
        *map(encoding.indicators, encoding.spec.categorical),
    )
    features = F.concat(*(array.cast("array<double>") for array in feature_arrays))
    return df.withColumn("_features", array_to_vector(features))
