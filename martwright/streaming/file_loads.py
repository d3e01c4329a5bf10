"""Incremental file ingestion: append only previously unloaded files to the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright.plans.loading import LEDGER_TABLE, REJECTS_TABLE
from martwright.session import run_concurrently
from martwright.sources import deliveries
from martwright.sources.landing import Landing
from martwright.sources.scratch import short_lived_staging
from martwright.sources.warehouse import Warehouse
from martwright.streaming.batches import start_stream


def load_new_files(
    landing: Landing,
    warehouse: Warehouse,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each new file's valid records to its raw table and rejects to `rejected_records`.

    Files are identified by path. A file listed in `loaded_files` is never reloaded, even if it was recorded
    by a full load or the stream's checkpoint has been lost.
    """
    spark, sources = warehouse.spark, landing.sources
    run_concurrently(
        spark,
        lambda source: warehouse.create(source.table, source.loaded_schema),
        sources,
    )

    def append_files(file_contents: DataFrame, label: str) -> None:
        with short_lived_staging(spark) as stage:
            parsed_df = stage(
                deliveries.parse_records(
                    landing.records(file_contents, stage), sources
                ),
                "source",
            )
            parsed_df = _exclude_loaded_files(parsed_df, warehouse)
            tables = {
                source.table: deliveries.select_accepted_rows(parsed_df, source)
                for source in sources
            }
            tables[REJECTS_TABLE] = deliveries.rejected_records(parsed_df)
            warehouse.append_all(tables, label)
            # Write the ledger last, so a replay still treats these files as new and completes the other tables.
            warehouse.append(
                LEDGER_TABLE, deliveries.count_records_per_file(parsed_df), label
            )

    # A stream permanently skips files from other sources, so each set of sources needs its own checkpoint.
    job = f"load_{landing.fingerprint()}"
    return start_stream(
        landing.arriving_contents(files_per_batch),
        warehouse,
        job,
        append_files,
        interval,
    )


def _exclude_loaded_files(parsed_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    if not warehouse.exists(LEDGER_TABLE):
        return parsed_df
    loaded_files = warehouse.read(LEDGER_TABLE).join(
        parsed_df.select("file_path").distinct(), "file_path", "semi"
    )
    return (
        parsed_df
        if loaded_files.isEmpty()
        else parsed_df.join(loaded_files, "file_path", "anti")
    )
