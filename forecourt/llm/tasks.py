"""Helpers for running NumPy code over Arrow data on executors, in size-bounded blocks of text."""

from __future__ import annotations

import io
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.llm.arrays import segment_offsets
from forecourt.runtime import new_scratch_path
from forecourt.sources import files

BLOCK_BYTES = 2**20

# Several copies of each batch are held off-heap and in the worker, so use a smaller size than
# Spark's default unless the session sets one. A block is never larger than its batch.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000

# Zero-based, half-open ranges within a text.
SPANS_SCHEMA = "array<struct<start: int, end: int>>"

# Result columns in schema order: NumPy arrays, Arrow arrays or lists.
Columns = Sequence

_shipped_to: WeakSet = WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once, so it does not have to be installed there."""
    package = Path(__file__).resolve().parents[1]
    with _ship_lock:
        # If the package is not a directory, it was loaded from an archive Spark already shipped.
        if spark.sparkContext in _shipped_to or not package.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for module in sorted(package.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{new_scratch_path(spark, package.name)}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_to.add(spark.sparkContext)


def text_udf(
    spark: SparkSession,
    func: Callable[..., Columns],
    schema: str,
    block_bytes=BLOCK_BYTES,
) -> Callable:
    """Create an Arrow UDF that maps a text column and any extra columns to a ``schema`` struct.

    ``func`` receives a block of texts as bytes, followed by the extra columns as Arrow arrays.
    """
    arrow_schema = _prepare_arrow_task(spark, schema)

    def evaluate(texts: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        results = (
            func(as_bytes(texts[rows]), *(column[rows] for column in extra_columns))
            for rows in _block_slices(texts, block_bytes)
        )
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(evaluate, schema).asNondeterministic()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition's record batches to any number of result blocks."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (_to_record_batch(result, arrow_schema) for result in func(batches))
        # Workers are reused, and the next task may need this memory through a different allocator.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(evaluate, schema)


def map_text_blocks(
    df: DataFrame,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Apply ``func`` to blocks of consecutive rows holding about ``block_bytes`` of ``text``."""

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows in _block_slices(batch["text"], block_bytes):
                yield from func(pa.Table.from_batches([batch[rows]]))

    return map_partitions(df, evaluate, schema)


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Map each group to one result block. The caller must ensure group sizes are bounded."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def evaluate(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(*group_cols).applyInArrow(evaluate, schema)


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_list_array(values, counts: np.ndarray) -> pa.Array:
    """Build a list column from flat ``values`` and per-row ``counts``."""
    return pa.ListArray.from_arrays(segment_offsets(counts).astype(np.int32), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the count per row."""
    counts = pc.list_value_length(lists).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(), counts


def to_span_array(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.Array:
    """Build a ``SPANS_SCHEMA`` column. The spans must be sorted by their index in ``rows``."""
    bounds = [starts.astype(np.int32), ends.astype(np.int32)]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return to_list_array(spans, np.bincount(rows, minlength=num_rows))


def flatten_span_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span in a ``SPANS_SCHEMA`` column."""
    spans = lists.flatten()
    rows = np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    return rows, spans.field("start").to_numpy(), spans.field("end").to_numpy()


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _block_slices(texts: pa.Array, block_bytes: int) -> list[slice]:
    """Split rows into similarly sized slices, each at most ``block_bytes`` plus its last text."""
    offsets = segment_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    num_blocks = -(-offsets[-1] // block_bytes)
    boundaries = np.unique(
        np.searchsorted(offsets, np.linspace(0, offsets[-1], num_blocks + 1))
    ).tolist()
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]
