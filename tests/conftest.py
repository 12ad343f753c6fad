from __future__ import annotations

import os
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from forecourt.operators.joins import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING
from forecourt.sources.tables import create_literal_df
from tests.odd_tables import write_edge_case_tables

# Force the large-data code paths on small tables: many partitions, salting and no broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 5,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    BROADCAST_BYTES_SETTING: -1,
    GROUP_ROWS_SETTING: 7,
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(directory)
    return str(directory)


@contextmanager
def settings(spark, values: dict[str, object]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def table(spark):
    """Build a small DataFrame from a schema and rows. A single-column row may be a scalar."""

    def create_df(schema: str, *rows):
        return create_literal_df(
            spark, (row if isinstance(row, tuple) else (row,) for row in rows), schema
        )

    return create_df
