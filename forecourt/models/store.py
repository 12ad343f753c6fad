"""Save and load models with their preprocessing. Loading does not require the training data."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import SparkSession

from forecourt.models.encoding import Encoding
from forecourt.models.linear import LinearModel
from forecourt.models.spec import FeatureSpec
from forecourt.models.trees import Binning, TreeModel
from forecourt.sources.versions import MissingInput, Output, VersionedFolder

Model = LinearModel | TreeModel

_DESCRIPTION, _ENSEMBLE = "model.json", "ensemble"
_ENSEMBLES = {
    cls.__name__: cls for cls in (RandomForestRegressionModel, GBTRegressionModel)
}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save the model as JSON, plus MLlib's native format for tree ensembles.

    The previous version remains current until the save completes.
    """
    with VersionedFolder(spark, path).publish() as output:
        if isinstance(model, LinearModel):
            metadata = asdict(model)
        else:
            metadata = {
                **asdict(model.binning),
                _ENSEMBLE: type(model.ensemble).__name__,
            }
            model.ensemble.save(f"{output.path}/{_ENSEMBLE}")
        output.write_text(_DESCRIPTION, json.dumps(metadata, indent=1))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the latest model saved under ``path``."""
    version, metadata = _load_latest_metadata(spark, path)
    encoding = _parse_encoding(metadata)
    if _ENSEMBLE not in metadata:
        return LinearModel(encoding, metadata["intercept"], metadata["coefficients"])
    ensemble = _ENSEMBLES[metadata[_ENSEMBLE]].load(version.locate(_ENSEMBLE))
    return TreeModel(Binning(encoding, metadata["thresholds"]), ensemble)


def load_spec(spark: SparkSession, path: str) -> FeatureSpec:
    """Load the feature spec of the latest model under ``path`` without reading its trees."""
    _, metadata = _load_latest_metadata(spark, path)
    return _parse_encoding(metadata).spec


def _load_latest_metadata(spark: SparkSession, path: str) -> tuple[Output, dict]:
    version = VersionedFolder(spark, path).latest()
    if version is None:
        raise MissingInput(f"There is no saved model in {path}. Run 'train' first.")
    return version, json.loads(version.read_text(_DESCRIPTION))


def _parse_encoding(metadata: dict) -> Encoding:
    encoding_fields = dict(metadata["encoding"])
    columns = encoding_fields.pop("spec")
    spec = FeatureSpec(
        columns["target"], tuple(columns["numeric"]), tuple(columns["categorical"])
    )
    return Encoding(spec, **encoding_fields)
