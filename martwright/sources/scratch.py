"""Materialize intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.session import is_local_mode
from martwright.sources.filesystem import Folder, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A staging function: either `staged` or the callable yielded by `short_lived_staging`.
Stager = Callable[..., DataFrame]

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (`spark.checkpoint.dir`), which may be left unset only in local mode."""
    context = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
        if folder is None:
            if not is_local_mode(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            folder = tempfile.mkdtemp(prefix="martwright-")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create an empty subfolder of the checkpoint folder. It is deleted when the Spark application exits."""
    return (
        Folder(spark, get_shared_folder(spark)) / f"martwright-{uuid.uuid4().hex}"
    ).create(temporary=True)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a reliable checkpoint and return the checkpointed DataFrame."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `rows` as a scratch Parquet table so that each consumer can scan only the data it needs."""
    return _stage_as_parquet(
        create_scratch_folder(rows.sparkSession), rows, *partition_by
    )


@contextmanager
def short_lived_staging(spark: SparkSession) -> Iterator[Stager]:
    """Yield a variant of `staged` for micro-batches, whose tables are deleted when the `with` block exits."""
    folder = create_scratch_folder(spark)
    try:
        yield partial(_stage_as_parquet, folder)
    finally:
        folder.remove()


def _stage_as_parquet(folder: Folder, rows: DataFrame, *partition_by: str) -> DataFrame:
    path = (folder / uuid.uuid4().hex).path
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
