"""Check that a reloaded model accepts raw inputs and prices an upgraded vehicle higher."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.columns import ROW_ID, any_of
from forecourt.jobs.features import read_features
from forecourt.jobs.train import PREDICTIONS, saved_model
from forecourt.models.scoring import score
from forecourt.models.store import Model, load_model, save_model
from forecourt.operators.evaluation import PREDICTED
from forecourt.operators.requests import with_price_label, with_rupee_amount
from forecourt.sources.tables import create_literal_df
from forecourt.sources.versions import Output
from forecourt.vehicles import REQUEST_DEFAULTS, REQUEST_SCHEMA, UPGRADE_OVERRIDES

CASES = {"base": REQUEST_DEFAULTS, "dearer": REQUEST_DEFAULTS | UPGRADE_OVERRIDES}

_TOLERANCE = 1e-9


def run(out: Output, features: Output, train: Output) -> None:
    """Validate the saved model against the test predictions computed before it was saved."""
    scored_df = read_features(features).join(train.read(PREDICTIONS), ROW_ID)
    out.write_csv("cases", check_reloaded_model(saved_model(train), scored_df))


def check_round_trip(out: Output, model: Model, test_df: DataFrame) -> None:
    """Save and reload a fitted model, then compare its predictions with the original's."""
    path = f"{out.path}/model"
    save_model(out.spark, model, path)
    out.write_csv(
        "cases",
        check_reloaded_model(load_model(out.spark, path), score(model, test_df)),
    )


def check_reloaded_model(model: Model, scored_df: DataFrame) -> DataFrame:
    """Score both ``CASES`` and count the rows of ``scored_df`` whose prediction has changed.

    If the upgraded vehicle is not priced higher, ``above_base`` reports it; no error is raised.
    """
    spark = scored_df.sparkSession
    within_tolerance = any_of(
        [F.abs(F.col("estimate") - F.col(PREDICTED)) <= _TOLERANCE]
    )
    changed_rows = score(model, scored_df, "estimate").filter(~within_tolerance).count()
    input_ddl = StructType([REQUEST_SCHEMA[name] for name in REQUEST_DEFAULTS]).toDDL()
    cases = ((name, *values.values()) for name, values in CASES.items())
    estimates_df = score(
        model,
        create_literal_df(spark, cases, f"case_name string, {input_ddl}"),
        "estimate",
    )
    base_price = estimates_df.filter(F.col("case_name") == "base").first().estimate
    labelled_df = with_rupee_amount(
        with_price_label(estimates_df, "estimate"), "estimate"
    )
    return labelled_df.withColumns(
        {
            "above_base": F.col("estimate") > base_price,
            "changed_rows": F.lit(changed_rows).cast("bigint"),
        }
    )
