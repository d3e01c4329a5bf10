"""Test that streaming jobs match their batch results regardless of micro-batch order, size or failures."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import substring_index

from martwright import Warehouse
from martwright.plans.loading import LEDGER_TABLE, build_load_report
from martwright.plans.marts import dim_date
from martwright.sources.landing import DropFolder, FileTable
from martwright.sources.schemas import ORDER_ITEMS, ORDERS, SELLERS, TABLE_SCHEMAS
from martwright.sources.scratch import get_shared_folder
from martwright.sources.tables import TableFolder
from martwright.sources.warehouse import RETAINED_OLD_VERSIONS
from martwright.streaming import batches, order_feed, order_items
from martwright.streaming.file_loads import load_new_files
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    create_dataframe,
    collect_sorted_rows,
    run_reference_sql,
)


class FailOnceWarehouse(Warehouse):
    """Warehouse that raises once, immediately after writing a batch to the table named by `stop_after`."""

    stop_after = None

    def append(self, name, df, batch):
        return self._then_stop(name, super().append(name, df, batch))

    def replace(self, name, df, *layout):
        return self._then_stop(name, super().replace(name, df, *layout))

    def replace_partitions(self, name, df):
        return self._then_stop(name, super().replace_partitions(name, df))

    def _then_stop(self, name, result):
        if name == self.stop_after:
            self.stop_after = None
            raise RuntimeError("stopped on purpose")
        return result


@pytest.fixture
def whole(spark, damaged_tables):
    return TableFolder(spark, damaged_tables)


@pytest.fixture
def run_in_parts(spark, damaged_tables, tmp_path):
    """Return a runner that writes the input tables in three random splits and runs a streaming job after each.

    The second run fails on purpose, and a final run has no new data. Each uses a new `Warehouse` to simulate a restart.
    """

    def run(table_names, start_query, stop_after):
        source_tables = TableFolder(spark, str(tmp_path / "arriving"))

        def restart_query(stop_after=None):
            warehouse = FailOnceWarehouse(spark, str(tmp_path / "warehouse"))
            warehouse.stop_after = stop_after
            start_query(source_tables, warehouse).awaitTermination()

        def write_split(split_index):
            for name in table_names:
                table = pq.read_table(f"{damaged_tables}/{name}.parquet")
                shuffled_indices = random.Random(name).sample(
                    range(len(table)), len(table)
                )
                table_dir = Path(source_tables.location(name).path)
                table_dir.mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    table.take(shuffled_indices[split_index::3]),
                    table_dir / f"part-{split_index}.parquet",
                )

        write_split(0)
        restart_query()
        write_split(1)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            restart_query(stop_after)
        write_split(2)
        for _ in range(2):
            restart_query()
        return Warehouse(spark, str(tmp_path / "warehouse"))

    return run


@pytest.mark.parametrize("stop_after", ["raw_orders", LEDGER_TABLE])
def test_incremental_load_matches_batch(
    spark, run_in_parts, damaged_tables, stop_after
):
    def start_query(source_tables, warehouse):
        return load_new_files(
            FileTable(spark, Path(source_tables.location("landing_files").path).parent),
            warehouse,
        )

    warehouse = run_in_parts(["landing_files"], start_query, stop_after)
    assert_same_rows(
        build_load_report(warehouse),
        run_reference_sql("load_raw_tables", damaged_tables),
    )


def test_drop_folder_loads_each_path_once_even_after_checkpoint_loss(
    spark, warehouse, tmp_path, monkeypatch
):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()

    def ingest_and_collect(file_name):
        # Write the same synthetic content under each file name.
        (drop_dir / file_name).write_text('seller_id,seller_city\ns1,"two\nlines"\n')
        load_new_files(
            DropFolder(spark, drop_dir, [SELLERS]), warehouse
        ).awaitTermination()
        sellers_df = warehouse.read(SELLERS.table, SELLERS.loaded_schema)
        return collect_sorted_rows(
            sellers_df.select(substring_index("file_path", "_", -1), "seller_city")
        )

    assert ingest_and_collect("sellers_1.csv") == [("1.csv", "two\nlines")]
    assert len(ingest_and_collect("sellers_2.csv.tmp")) == 1
    assert len(ingest_and_collect("sellers_2.csv")) == 2
    monkeypatch.setattr(
        warehouse, "checkpoint_path", lambda job: str(tmp_path / "fresh_checkpoint")
    )
    assert [name for name, _ in ingest_and_collect("sellers_3.csv")] == [
        "1.csv",
        "2.csv",
        "3.csv",
    ]


def test_upsert_matches_batch(run_in_parts, whole, damaged_tables):
    def start_query(source_tables, warehouse):
        return order_feed.upsert_orders(
            source_tables.stream("order_feed"), whole.read("raw_orders"), warehouse
        )

    warehouse = run_in_parts(["order_feed"], start_query, order_feed.ORDER_STATES_TABLE)
    order_states_df = warehouse.read(order_feed.ORDER_STATES_TABLE).select(
        *ORDERS.columns, "record_id"
    )
    assert_same_rows(
        order_states_df, run_reference_sql("upsert_orders", damaged_tables)
    )


def test_daily_activity_matches_batch(run_in_parts, damaged_tables):
    def start_query(source_tables, warehouse):
        return order_feed.maintain_daily_activity(
            source_tables.stream("order_feed", files_per_batch=1), warehouse
        )

    warehouse = run_in_parts(
        ["order_feed"], start_query, order_feed.DAILY_ACTIVITY.table
    )
    assert_same_rows(
        order_feed.DAILY_ACTIVITY.read(warehouse),
        run_reference_sql("stream_daily_order_activity", damaged_tables),
    )


@pytest.mark.parametrize(
    "stop_after", [order_items.ARRIVED_ITEMS_TABLE, order_items.LIVE_FACT_TABLE]
)
def test_live_fact_matches_batch(run_in_parts, damaged_tables, stop_after):
    table_names = ["raw_order_items", "raw_orders"]

    def start_query(source_tables, warehouse):
        return order_items.maintain_fact_orders(
            *map(source_tables.stream, table_names), warehouse
        )

    warehouse = run_in_parts(table_names, start_query, stop_after)
    assert_same_rows(
        warehouse.read(order_items.LIVE_FACT_TABLE),
        run_reference_sql("fact_orders", damaged_tables),
    )


def test_quality_gate_writes_each_item_exactly_once(
    run_in_parts, whole, damaged_tables
):
    def start_query(source_tables, warehouse):
        lookup_dfs = whole.read("raw_products"), whole.read("raw_sellers")
        return order_items.gate_order_items(
            source_tables.stream("raw_order_items"), *lookup_dfs, warehouse
        )

    warehouse = run_in_parts(
        ["raw_order_items"], start_query, order_items.ACCEPTED_TABLE
    )
    accepted_df = warehouse.read(order_items.ACCEPTED_TABLE)
    quarantined_df = warehouse.read(order_items.QUARANTINE_TABLE)
    assert_same_rows(
        accepted_df.union(quarantined_df.drop("reasons")),
        whole.read("raw_order_items").collect(),
    )
    expected = run_reference_sql("stream_item_quality_gate", damaged_tables)
    assert_same_rows(
        quarantined_df.groupBy("reasons").count(),
        [row[:2] for row in expected if row[0] != "accepted"],
    )


def test_stream_requires_input_path_and_creates_empty_table_before_data_arrives(
    spark, warehouse, tmp_path
):
    tables = TableFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        tables.stream("order_feed")
    (tmp_path / "order_feed.parquet").mkdir()
    order_feed.maintain_daily_activity(
        tables.stream("order_feed"), warehouse
    ).awaitTermination()
    assert order_feed.DAILY_ACTIVITY.read(warehouse).isEmpty()


class SpyWarehouse(Warehouse):
    """Warehouse that records the number of buckets read by each lookup in a stream's history."""

    def __init__(self, *args):
        super().__init__(*args)
        self.opened_buckets = []

    def _read_paths(self, paths, schema):
        df = super()._read_paths(paths, schema)
        self.opened_buckets.append(
            len({Path(file).parent.name for file in df.inputFiles()})
        )
        return df


def write_micro_batch(tables, name, batch_id, rows):
    table_dir = Path(tables.location(name).path)
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, TABLE_SCHEMAS[name]),
        table_dir / f"part-{batch_id}.parquet",
    )


MANY_ORDERS = [(f"o{n}", "c", "created", "2018-01-01 00:00:00") for n in range(50)]


def test_small_batches_read_one_bucket_and_clean_up_stale_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "COMPACT_AFTER_BATCHES", 3)
    tables = TableFolder(spark, str(tmp_path))
    warehouse = SpyWarehouse(spark, str(tmp_path / "warehouse"))
    lookup_dfs = create_dataframe(spark, MANY_ORDERS, ORDERS.schema), dim_date(spark)
    scratch_before = set(
        Path(get_shared_folder(spark).removeprefix("file:")).glob("martwright-*")
    )
    for batch_id, order_ids in enumerate([range(40), [1], [45], [2], [1]]):
        warehouse.opened_buckets.clear()
        write_micro_batch(
            tables,
            ORDER_ITEMS.table,
            batch_id,
            [(f"o{n}", 1, "p", "s", None, 1.0, 1.0) for n in order_ids],
        )
        order_items.maintain_monthly_sales(
            tables.stream(ORDER_ITEMS.table), *lookup_dfs, warehouse, 4
        ).awaitTermination()
    assert collect_sorted_rows(order_items.MONTHLY_SALES.read(warehouse)) == [
        (2018, 1, 88, 44, 41)
    ]
    assert max(warehouse.opened_buckets) == 1
    assert warehouse.appended_batches(order_items.COUNTED_ORDERS_TABLE) == 2
    assert (
        len((warehouse.root / order_items.MONTHLY_SALES.table).children())
        == 1 + RETAINED_OLD_VERSIONS
    )
    assert (
        set(Path(get_shared_folder(spark).removeprefix("file:")).glob("martwright-*"))
        == scratch_before
    )


def test_order_lookup_for_late_arriving_item_reads_one_bucket(spark, tmp_path):
    tables = TableFolder(spark, str(tmp_path))
    warehouse = SpyWarehouse(spark, str(tmp_path / "warehouse"))
    write_micro_batch(tables, ORDERS.table, 0, MANY_ORDERS)
    for batch_id, order_ids in enumerate([range(40), [45]]):
        warehouse.opened_buckets.clear()
        write_micro_batch(
            tables,
            ORDER_ITEMS.table,
            batch_id,
            [(f"o{n}", 1, "p", "s") for n in order_ids],
        )
        streams = tables.stream(ORDER_ITEMS.table), tables.stream(ORDERS.table)
        order_items.maintain_fact_orders(*streams, warehouse, 4).awaitTermination()
    assert max(warehouse.opened_buckets) == 1
    assert warehouse.read(order_items.LIVE_FACT_TABLE).count() == 41


def test_single_order_upsert_rewrites_one_bucket_and_ignores_stale_record(
    spark, warehouse, tmp_path
):
    tables = TableFolder(spark, str(tmp_path))
    orders_df = create_dataframe(spark, MANY_ORDERS, ORDERS.schema)
    for batch_id, (extracted_ms, status) in enumerate(
        [(20, "shipped"), (10, "approved")]
    ):
        write_micro_batch(
            tables,
            "order_feed",
            batch_id,
            [(batch_id, extracted_ms, None, " o7", "c", status)],
        )
        order_feed.upsert_orders(
            tables.stream("order_feed"), orders_df, warehouse, 4
        ).awaitTermination()
        status_counts_df = (
            warehouse.read(order_feed.ORDER_STATES_TABLE)
            .groupBy("order_status")
            .count()
        )
        assert collect_sorted_rows(status_counts_df) == [
            ("created", 49),
            ("shipped", 1),
        ]
    assert (
        len(list(Path(warehouse.root.path).glob("order_states/v000003/*/table_part=*")))
        == 1
    )
