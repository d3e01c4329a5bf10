from __future__ import annotations

import random
from collections.abc import Callable, Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from martwright import Warehouse, create_session
from martwright.sources.schemas import SOURCES, TABLE_SCHEMAS
from tests.support import get_shared_tables_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        # Tiny jobs do not benefit from the optimising JIT compiler; disabling it halves the suite's CPU time.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(set_conf) -> None:
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, like large ones."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def no_broadcasts(set_conf) -> None:
    """Disable automatic broadcast joins."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def damaged_tables(spark, tmp_path_factory) -> str:
    """Write a copy of the smallest shared tables with injected nulls, duplicate rows and duplicate keys."""
    rng = random.Random(7)
    tables = {
        name: pq.read_table(
            f"{get_shared_tables_dir('sf0.001')}/{name}.parquet"
        ).to_pylist()
        for name in TABLE_SCHEMAS
    }
    for source in SOURCES:
        rows = tables[source.table]
        for row in rows:
            row.update({name: None for name in row if rng.random() < 0.04})
        sample_size = len(rows) // 10
        rows += [
            {**rng.choice(rows), source.key: row[source.key]}
            for row in rng.sample(rows, sample_size)
        ]
        rows += rng.sample(rows, sample_size)
    tables["order_feed"] += rng.choices(tables["order_feed"], k=60)
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(tmp_path_factory.mktemp("damaged"), **tables)
