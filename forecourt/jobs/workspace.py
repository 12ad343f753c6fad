"""Single entry point for all jobs, which exchange data only through their workspace outputs."""

from __future__ import annotations

import inspect
import json
import logging
from collections.abc import Mapping
from contextlib import AbstractContextManager
from types import ModuleType
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.columns import ROW_ID, union_all
from forecourt.jobs import (
    analyze,
    clean,
    estimate,
    explore,
    features,
    ingest,
    inspection,
    inventory,
    retrain,
    spot_check,
    train,
    tune,
    update,
)
from forecourt.models.selection import LINEAR
from forecourt.runtime import materialize
from forecourt.sources import inputs
from forecourt.sources.incremental import KeyedTable
from forecourt.sources.versions import MissingInput, Output, VersionedFolder
from forecourt.vehicles import SALE_COLUMNS

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A job and its dependencies: the raw inputs and upstream stages passed to its ``run``."""

    job: ModuleType
    needs: tuple[str, ...]


RAW_INPUTS = {
    "sales": inputs.read_sales,
    "requests": inputs.read_requests,
    "deliveries": lambda spark, source, csv: inputs.read_raw_lines(spark, source),
}
MAIN_STAGES = {
    "inspect": Stage(inspection, ("sales",)),
    "clean": Stage(clean, ("sales",)),
    "features": Stage(features, ("sales",)),
    "explore": Stage(explore, ("features",)),
    "train": Stage(train, ("features",)),
    "analyze": Stage(analyze, ("features", "train")),
    "estimate": Stage(estimate, ("train", "requests")),
}
STAGES = {
    "ingest": Stage(ingest, ("deliveries",)),
    **MAIN_STAGES,
    "tune": Stage(tune, ("features",)),
    "spot-check": Stage(spot_check, ("features", "train")),
    "inventory": Stage(inventory, ("features", "train", "analyze")),
    "retrain": Stage(retrain, ("features", "train")),
}
# Output tables of a full run, mapped to the stage that writes each.
ARTIFACTS = {
    features.FEATURE_TABLE: "features",
    train.COMPARISON: "train",
    train.PREDICTIONS: "train",
    analyze.IMPORTANCE: "analyze",
    analyze.CATEGORY_PRICES: "analyze",
    estimate.REJECTED: "estimate",
    estimate.ESTIMATES: "estimate",
}


class Workspace:
    """A root directory with one subdirectory per stage, plus read-only raw inputs.

    ``sources`` gives the locations of ``sales``, ``requests`` and ``deliveries`` as needed, and
    ``csv`` sets the read options for CSV sources. If ``sales`` is omitted, the records accepted by
    the ``ingest`` stage are used.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        csv: inputs.CsvFormat = inputs.CsvFormat(),
        **sources: str | None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.csv = csv
        self.sources = {name: source for name, source in sources.items() if source}

    def output(self, stage: str) -> Output:
        """Return the latest complete output of a stage."""
        latest = self._folder(stage).latest()
        if latest is None:
            raise MissingInput(
                f"{self.root} has no output of '{stage}'. Run '{stage}' first."
            )
        return latest

    def run(self, stage: str, **options: Any) -> Output:
        """Run one stage. Its output replaces the previous version only once it is complete."""
        job, dependencies = STAGES[stage]
        with self._publish(stage, options) as out:
            log.info("Running '%s' into %s.", stage, out.path)
            job.run(out, **{name: self.read(name) for name in dependencies}, **options)
        return out

    def run_all(
        self, force: bool = False, options: Mapping[str, Mapping] | None = None
    ) -> None:
        """Run the seven main stages in order, skipping up-to-date ones unless ``force`` is set."""
        for stage in MAIN_STAGES:
            stage_options = (options or {}).get(stage, {})
            if force or not self.is_up_to_date(stage, **stage_options):
                self.run(stage, **stage_options)
            else:
                log.info("Keeping the finished stage '%s'.", stage)

    def is_up_to_date(self, stage: str, **options: Any) -> bool:
        """Check that a stage ran with these options and the current inputs and its tables exist."""
        latest = self._folder(stage).latest()
        return (
            latest is not None
            and latest.notes["inputs"] == self._signatures(stage)
            and latest.notes.get("options") == _serialize_options(stage, options)
            and all(map(latest.has, latest.tables))
        )

    def retrain(self) -> Output:
        """Run ``retrain`` and, if its model is promoted, publish it as the ``train`` output."""
        retrain_output = self.run("retrain")
        if retrain_output.notes["promoted"]:
            with self._publish("train", {"models": [LINEAR]}) as out:
                retrain.promote_model(out, retrain_output)
        return retrain_output

    def apply_updates(self, updates_df: DataFrame, batches: int = 1) -> DataFrame:
        """Merge a feed into the sales table, republish the feature table and return its changes.

        Subsequent runs read the merged sales, and ``run_all`` reruns any stale stages.
        Every step is idempotent, so the same feed can be reapplied after an interruption.
        """
        if not self._has_merged_sales():
            self.settle_sales(keep_merged=False)
        raw_df = self._raw("sales")
        sales_table = self._kept("sales")
        feature_table = self._kept("features")
        update.init_feature_table(feature_table, raw_df)
        update.init_sales_table(sales_table, raw_df, updates_df)
        update.merge_updates(sales_table, updates_df, batches)
        # Include every record ever updated, in case a previous refresh was interrupted.
        updated_df = materialize(
            sales_table.read().filter(F.col("origin") != "kept").select(*raw_df.columns)
        )
        changes_df = update.refresh_features(
            feature_table, self.read("sales"), updated_df
        )
        if not self.is_up_to_date("features"):
            with self._publish("features", {}) as out:
                features.store(out, self.read("sales"), feature_table.read())
        return changes_df

    def settle_sales(self, keep_merged: bool) -> None:
        """Resolve a change to the raw sales by keeping the merged sales or resetting to the raw.

        Resetting starts a new generation and leaves the previous merged tables in place, unused.
        """
        origin = self._origin()
        generation = (origin.notes["generation"] if origin else 0) + (not keep_merged)
        with self._folder("update/origin").publish(generation=generation) as out:
            out.notes["signature"] = self._raw_signature("sales")

    def artifact_counts(self) -> DataFrame:
        """Read back each table in ``ARTIFACTS`` and return its row count."""
        return union_all(
            self.output(stage)
            .read(name)
            .agg(F.lit(name).alias("artifact"), F.count("*").alias("row_count"))
            for name, stage in ARTIFACTS.items()
        )

    def read(self, name: str) -> DataFrame | Output:
        """Return a stage's output or a raw input DataFrame. Sales include any merged updates."""
        if name in STAGES:
            return self.output(name)
        if name == "sales" and self._has_merged_sales():
            return self._kept(name).read().select(ROW_ID, *SALE_COLUMNS)
        return self._raw(name)

    def _raw(self, name: str) -> DataFrame:
        if name in self.sources:
            return RAW_INPUTS[name](self.spark, self.sources[name], self.csv)
        accepted_df = ingest.accepted(self._load_in_place_of(name))
        return accepted_df.select(F.col("line_id").alias(ROW_ID), *SALE_COLUMNS)

    def _raw_signature(self, name: str) -> str:
        if name in self.sources:
            source = self.sources[name]
            csv_suffix = (
                f" read as {self.csv.reading}"
                if inputs.is_csv(self.spark, source)
                else ""
            )
            return inputs.fingerprint_source(self.spark, source) + csv_suffix
        return f"ingest-{self._load_in_place_of(name).version}"

    def _load_in_place_of(self, name: str) -> Output:
        ingest_output = self._folder("ingest").latest() if name == "sales" else None
        if ingest_output is None:
            raise MissingInput(
                f"This needs the raw {name}. Say where they are with --{name}."
            )
        return ingest_output

    def _signatures(self, stage: str) -> dict[str, str]:
        def get_signature(name: str) -> str:
            if name in STAGES:
                return self.output(name).version
            if name == "sales" and self._has_merged_sales():
                return self._kept(name).folder.latest().path.removeprefix(self.root)
            return self._raw_signature(name)

        return {name: get_signature(name) for name in STAGES[stage].needs}

    def _folder(self, stage: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{stage}")

    def _publish(
        self, stage: str, options: Mapping[str, Any]
    ) -> AbstractContextManager[Output]:
        notes = {
            "inputs": self._signatures(stage),
            "options": _serialize_options(stage, options),
        }
        if "sales" in STAGES[stage].needs:
            raw_source = (
                self.sources.get("sales") or self._load_in_place_of("sales").path
            )
            notes["source"] = (
                self._kept("sales").folder.root
                if self._has_merged_sales()
                else raw_source
            )
        return self._folder(stage).publish(**notes)

    def _origin(self) -> Output | None:
        """Return metadata on the raw sales that the ``apply_updates`` tables are based on."""
        return self._folder("update/origin").latest()

    def _has_merged_sales(self) -> bool:
        """Return whether updates have been merged. Raise if the raw sales have changed since."""
        origin = self._origin()
        if origin is None or not self._kept("sales").exists():
            return False
        if origin.notes["signature"] != self._raw_signature("sales"):
            raise MissingInput(
                "The raw sales have changed since updates were merged into them. Run 'settle "
                "--keep merged' to go on with the merged sales, or '--keep raw' to start again."
            )
        return True

    def _kept(self, name: str) -> KeyedTable:
        root = f"{self.root}/update/{self._origin().notes['generation']}/{name}"
        return KeyedTable(self.spark, root, [ROW_ID])


def _serialize_options(stage: str, options: Mapping[str, Any]) -> str:
    """Serialize a stage's options, including defaults, to JSON for the manifest."""
    bound_args = inspect.signature(STAGES[stage].job.run).bind_partial(**options)
    bound_args.apply_defaults()
    return json.dumps(bound_args.arguments, sort_keys=True, default=repr)
