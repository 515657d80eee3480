import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from reeltally.session import build_session
from tests import builders
from tests.shuffles import Shuffle, collect_shuffles


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[4]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset so that jobs depending on the session time zone fail.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
        # The test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("reeltally tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch) -> None:
    """Force large-input code paths on small data: no auto-broadcast, no partition coalescing, salted hot keys."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("reeltally.operators.joins.HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr("reeltally.operators.joins.MIN_SAMPLED_ROWS", 20)


@pytest.fixture
def shuffles(monkeypatch) -> list[Shuffle]:
    """Record the shuffles of every DataFrame written to Parquet or checkpointed during the test."""
    recorded_shuffles = []
    original_write = DataFrameWriter.parquet
    original_checkpoint = DataFrame.checkpoint

    def spy_write(writer, *args):
        recorded_shuffles.extend(collect_shuffles(writer._df))
        original_write(writer, *args)

    def spy_checkpoint(df):
        recorded_shuffles.extend(collect_shuffles(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(DataFrame, "checkpoint", spy_checkpoint)
    return recorded_shuffles


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("odd"), **builders.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(builders.SCHEMAS, [])
    )
