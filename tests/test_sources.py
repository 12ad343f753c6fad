"""Tests for readers and writers. All CSV data here, including malformed lines, is synthetic."""

from __future__ import annotations

import itertools
import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from forecourt import runtime
from forecourt.sources import csv, inputs
from forecourt.sources.incremental import (
    DELETED,
    KEEP_VERSIONS_SETTING,
    AppendTable,
    KeyedTable,
    AggregateTable,
)
from forecourt.sources.versions import MissingInput, VersionedFolder
from tests.compare import assert_rows
from tests.conftest import settings
from tests.odd_tables import HEADER, NAMES


def test_csv_round_trip_preserves_values(spark, table, tmp_path):
    alphabet = ['"', ",", "\\", "\n", "\r", " ", "\0", "#", "a", "\ufeff"]
    strings = (
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product(alphabet, repeat=n)
    )
    rng = random.Random(1)
    rows = [
        (
            text,
            rng.randrange(-(2**63), 2**63),
            rng.random() * 10.0 ** rng.randrange(-300, 300),
            text,
        )
        for text in (None, *NAMES, *strings)
    ] + [(None,) * 4]
    df = table("first string, whole bigint, price double, last string", *rows)
    csv.write_csv(df, f"{tmp_path}/out")
    assert_rows(
        csv.read_written_csv(spark, f"{tmp_path}/out", df.schema), rows, tolerance=0
    )


def test_external_csv_gets_inferred_schema_and_row_ids(spark, tmp_path):
    text = '\ufeffname,year,kms,price\r\n"two\nlines ",2014,NA,3\r\nNA,2015,7,1.5\r\n,2016,,N/A\r\n'
    (tmp_path / "sales.csv").write_bytes(text.encode())
    df = csv.read_csv(spark, f"{tmp_path}/sales.csv")
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "string",
        "bigint",
        "double",
        "double",
    ]
    expected = [
        (0, "two\nlines ", 2014, None, 3.0),
        (1, None, 2015, 7.0, 1.5),
        (2, None, 2016, None, None),
    ]
    assert_rows(df, expected)


def test_sales_csv_enforces_declared_schema(spark, tmp_path):
    (tmp_path / "good sales.csv").write_text(
        f"{HEADER}\n0075,2014.0,3,5.5,,Petrol ,Dealer,null,0\n"
    )
    expected = (0, "0075", 2014, 3.0, 5.5, None, "Petrol ", "Dealer", None, 0)
    assert_rows(inputs.read_sales(spark, str(tmp_path)), [expected])

    (tmp_path / "bad.csv").write_text(
        f"{HEADER}\nx,2014.5,3,5.5,1,Petrol,Dealer,Manual,0\n"
    )
    with pytest.raises(Exception, match="car_year must be bigint, not 2014.5"):
        inputs.read_sales(spark, str(tmp_path)).collect()

    (tmp_path / "narrow.csv").write_text("a,b\n1,2\n")
    with pytest.raises(ValueError, match="2 columns, but 9"):
        inputs.read_sales(spark, f"{tmp_path}/narrow.csv")


def test_reads_sales_from_catalog_table(spark, odd_dir):
    path = f"{odd_dir}/listings.parquet"
    spark.read.parquet(path).createOrReplaceTempView("raw_sales")
    assert_rows(
        inputs.read_sales(spark, "table:raw_sales"), inputs.read_sales(spark, path)
    )
    assert inputs.fingerprint_source(
        spark, "table:raw_sales"
    ) == inputs.fingerprint_source(spark, "table:raw_sales")


def test_read_lines_preserves_order_across_file_splits(spark, tmp_path, as_if_large):
    sizes = {"a": 3, "b": 400, "c": 1}
    lines = [
        (name, f"{name} line {n}\r")
        for name, size in sizes.items()
        for n in range(size)
    ]
    for name in sizes:
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{t}\n" for file, t in lines if file == name)
        )
    first_line_ids = {"a": 0, "b": 3, "c": 403}
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        df = csv.read_lines(spark, str(tmp_path)).select(
            "line_id", "file_id", "line_text"
        )
        assert_rows(
            df,
            [(n, first_line_ids[name], text) for n, (name, text) in enumerate(lines)],
        )


def test_interrupted_publish_keeps_last_committed_version(spark, table, tmp_path):
    folder = VersionedFolder(spark, f"{tmp_path}/job")
    assert folder.latest() is None
    with folder.publish() as version:
        version.write_csv("rows", table("x bigint", 1))
    with pytest.raises(KeyboardInterrupt), folder.publish() as version:
        version.write_csv("rows", table("x bigint", 2))
        raise KeyboardInterrupt
    assert_rows(folder.latest().read("rows"), [(1,)])
    with folder.publish() as version:
        version.write_csv("rows", table("x bigint", 3))
    assert_rows(folder.latest().read("rows"), [(3,)])
    with pytest.raises(MissingInput, match="Run 'job' first"):
        folder.latest().read("other")


def test_keyed_table_applies_batches_in_order_across_compaction(spark, table, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["k"])
    keyed_table.max_batches = 3
    keyed_table.replace(table("k bigint, v string", (1, "a"), (2, "b")))
    expected = {1: "a", 2: "b"}
    for key, value in [(2, "c"), (2, None), (3, "d"), (1, None), (1, "e")]:
        keyed_table.add(
            table(f"k bigint, v string, {DELETED} boolean", (key, value, value is None))
        )
        expected[key] = value
        assert_rows(keyed_table.read(), [item for item in expected.items() if item[1]])
    assert len(keyed_table.folder.latest().notes["parts"]) == 3


def test_batch_replay_is_idempotent_even_after_compaction(spark, table, tmp_path):
    agg_table = AggregateTable(spark, str(tmp_path), {"n": F.sum})
    for batch_id in (0, 0, 1, 1):
        agg_table.add(table("k string, n bigint", (None, 2), ("a", 1)), batch_id)
    agg_table.fold()
    agg_table.add(table("k string, n bigint", ("a", 1)), 1)
    assert_rows(agg_table.read(), [(None, 4), ("a", 2)])


def test_full_compaction_runs_only_when_batches_exceed_base_size(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path))
    append_table.max_batches = 2
    part_counts = []
    for row_count in (20_000, 1, 1, 30_000):
        append_table.add(spark.range(row_count, numPartitions=1))
        part_counts.append(len(append_table.folder.latest().notes["parts"]))
    assert part_counts == [1, 2, 2, 1] and append_table.read().count() == 50_002


def test_small_batches_are_compacted_without_rewriting_base(spark, table, tmp_path):
    base_df = spark.range(20_000, numPartitions=1).selectExpr("id AS k", "id AS n")
    keyed_table = KeyedTable(spark, f"{tmp_path}/keyed", ["k"])
    agg_table = AggregateTable(spark, f"{tmp_path}/tally", {"n": F.sum})
    for target in (keyed_table, agg_table):
        target.max_batches = 3
        target.replace(base_df)
        for key, n in [(1, 10), (2, 0), (1, 20), (3, 0), (3, 30), (0, 5), (1, 40)]:
            target.add(
                table(f"k bigint, n bigint, {DELETED} boolean", (key, n, n == 0))
            )
        parts = target.folder.latest().notes["parts"]
        assert parts[0][0] == "v000001" and len(parts) <= 3
    assert_rows(keyed_table.read().filter("k < 5"), [(0, 5), (1, 40), (3, 30), (4, 4)])
    assert_rows(
        agg_table.read().filter("k < 5"), [(0, 5), (1, 71), (2, 2), (3, 33), (4, 4)]
    )


def test_retention_removes_only_unreferenced_versions_created_by_writer(
    spark, table, tmp_path
):
    previous_writer = AppendTable(spark, str(tmp_path))
    reader = AppendTable(spark, str(tmp_path))
    for n in (-1, 0):
        previous_writer.replace(table("n bigint", n))
    assert_rows(reader.read(), [(0,)])
    with settings(spark, {KEEP_VERSIONS_SETTING: 1}):
        writer = AppendTable(spark, str(tmp_path))
    writer.max_batches = 2
    for n in range(1, 6):
        writer.add(table("n bigint", n))
    referenced = {part for part, _ in writer.folder.latest().notes["parts"]}
    assert {folder.name for folder in tmp_path.iterdir()} == referenced | {
        "v000001",
        "v000002",
    }
    assert_rows(reader.read(), zip(range(6)))


def test_large_splittable_csv_is_read_into_multiple_partitions(spark, tmp_path):
    lines = (f"{n},vela,2020,1.5,2.5,{n},CNG,Dealer,Manual,0\n" for n in range(3000))
    (tmp_path / "sales.csv").write_text(f"row_id,{HEADER}\n{''.join(lines)}")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 30_000}):
        sales_df = inputs.read_sales(
            spark, str(tmp_path), inputs.CsvFormat(splittable=True)
        )
        assert sales_df.rdd.getNumPartitions() > 3
        assert_rows(
            sales_df.select("row_id", "driven_kms"), ((n, n) for n in range(3000))
        )


def test_schema_inference_preserves_precision_and_parses_only_plain_numbers(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        f"big,trim,spaced\n{2**60 + 1},320d, 1\nNA,118d,2\n"
    )
    expected = [(0, 2**60 + 1, "320d", " 1"), (1, None, "118d", "2")]
    assert_rows(csv.read_csv(spark, str(tmp_path)), expected)


def test_reading_unwritten_table_raises_missing_input(spark, tmp_path):
    with pytest.raises(MissingInput):
        AppendTable(spark, str(tmp_path)).read()


def test_scratch_paths_use_configured_shared_folder(spark):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        runtime.get_shared_folder(spark)
        with settings(spark, {runtime.SHARED_FOLDER_SETTING: "hdfs:///shared/"}):
            assert runtime.new_scratch_path(spark, "job").startswith(
                "hdfs:///shared/job-"
            )


@pytest.mark.parametrize(
    "master", ["local", "local[4]", "yarn", "local-cluster[2,1,1024]"]
)
def test_shared_folder_is_required_outside_local_mode(master):
    session = mock.Mock(**{"conf.get.return_value": None})
    session.sparkContext = mock.Mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    if master in ("local", "local[4]"):
        folder = runtime.get_shared_folder(session)
        session.sparkContext.setCheckpointDir.assert_called_once_with(folder)
    else:
        with pytest.raises(RuntimeError, match=runtime.SHARED_FOLDER_SETTING):
            runtime.get_shared_folder(session)


def test_schema_inference_casts_only_digits_and_scans_all_rows(
    spark, tmp_path, monkeypatch
):
    column_cls = type(F.col("cell"))
    # Use a strict cast so that any attempt to cast a decimal or text value fails the test.
    monkeypatch.setattr(column_cls, "try_cast", column_cls.cast)
    lines = [
        "row_id,a,b,c,d,e,f",
        *(f"{n},x,1,1,1,1,1" for n in range(150)),
        "150,1,x,1.5,,1,1e3",
    ]
    (tmp_path / "late.csv").write_text("\n".join(lines))
    types = [dtype for _, dtype in csv.read_csv(spark, str(tmp_path)).dtypes[1:]]
    assert types == ["string", "string", "double", "double", "bigint", "double"]
