"""Versioned output directories with atomic commits.

Overwriting in place deletes the old output before the new one exists. Instead, each write goes to
a new version directory and is committed by writing a manifest. Readers use the highest version
with a manifest, so a job that fails partway leaves the last committed output as the current one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.runtime import run_concurrently
from forecourt.sources import files
from forecourt.sources.csv import read_written_csv, write_csv

MANIFEST = "_manifest.json"


class MissingInput(RuntimeError):
    """Raised when a required job input is missing. The message names it and how to produce it."""


@dataclass(frozen=True)
class Output:
    """The tables and files written by a single job run."""

    spark: SparkSession
    path: str
    notes: dict[str, Any] = field(default_factory=dict)
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)

    @property
    def version(self) -> str:
        return self.path.rpartition("/")[2]

    def has(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.path}/{name}")

    def locate(self, name: str) -> str:
        """Return the path of an artifact, raising ``MissingInput`` if it does not exist."""
        if not self.has(name):
            job = self.path.split("/")[-2]
            raise MissingInput(
                f"{name} is missing from {self.path}. Run '{job}' first."
            )
        return f"{self.path}/{name}"

    def read(self, name: str) -> DataFrame:
        path = self.locate(name)
        table_metadata = self.tables[name]
        schema = StructType.fromJson(table_metadata["schema"])
        if table_metadata["format"] == "csv":
            return read_written_csv(self.spark, path, schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def read_text(self, name: str) -> str:
        return files.read_text(self.spark, self.locate(name))

    def write_parquet(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write a table as Parquet and read it back."""
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{name}")
        return self._record(name, "parquet", df)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as CSV with a header and read it back."""
        write_csv(df, f"{self.path}/{name}")
        return self._record(name, "csv", df)

    def write_reports(self, **reports: Callable[[], DataFrame]) -> None:
        """Build independent reports concurrently and write each as CSV with a header."""

        def write_report(name: str) -> None:
            self.write_csv(name, reports[name]())

        run_concurrently(self.spark, *(partial(write_report, name) for name in reports))

    def write_text(self, name: str, text: str) -> None:
        files.write_text(self.spark, f"{self.path}/{name}", text)

    def _record(self, name: str, file_format: str, df: DataFrame) -> DataFrame:
        self.tables[name] = {"format": file_format, "schema": df.schema.jsonValue()}
        return self.read(name)


class VersionedFolder:
    """The versioned outputs of one job. Supports many readers but only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._highest_seen = 0
        self._published: list[Output] = []

    def latest(self) -> Output | None:
        """Return the latest committed output, if any."""
        for version in range(self._highest(), 0, -1):
            manifest_path = f"{self._path(version)}/{MANIFEST}"
            if files.exists(self.spark, manifest_path):
                manifest = json.loads(files.read_text(self.spark, manifest_path))
                return Output(
                    self.spark,
                    self._path(version),
                    manifest["notes"],
                    manifest["tables"],
                )
        return None

    @contextmanager
    def publish(self, **notes: Any) -> Iterator[Output]:
        """Yield an empty output and commit it as the latest version if the block succeeds."""
        output = Output(self.spark, self._path(self._highest() + 1), notes)
        yield output
        manifest = {"notes": output.notes, "tables": output.tables}
        output.write_text(MANIFEST, json.dumps(manifest, sort_keys=True))
        self._published.append(output)

    def discard_own(self, but: Collection[str]) -> None:
        """Delete the versions published by this instance, except those listed in ``but``."""
        for output in self._published:
            if output.version not in but:
                files.remove_folder(self.spark, output.path)
        self._published = [
            output for output in self._published if output.version in but
        ]

    def _highest(self) -> int:
        # A stream adds a version per micro-batch, so its writer lists the directory only once
        # and then probes for newer versions.
        if not self._published or not files.exists(
            self.spark, self._path(self._highest_seen)
        ):
            matches = (
                re.fullmatch(r"v(\d+)", n)
                for n in files.list_names(self.spark, self.root)
            )
            self._highest_seen = max(
                (int(match[1]) for match in matches if match), default=0
            )
        while files.exists(self.spark, self._path(self._highest_seen + 1)):
            self._highest_seen += 1
        return self._highest_seen

    def _path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"
