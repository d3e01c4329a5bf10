"""Multi-stage shuffle of compressed suffix payloads to any number of buckets.

Partitioning a text chunk directly into millions of buckets would produce payloads too small to compress.
Each shuffle therefore has a bounded fan-out: it routes payloads to groups of adjacent buckets, and the next
shuffle subdivides each group. A payload's `bucket` is the first bucket in its group.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, pmod, spark_partition_id

from martwright.session import get_shuffle_partitions

# A payload holds either serialised suffixes (`columns` and `bytes`) or `spans` already known to be duplicates.
PAYLOAD_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "columns": pa.binary(),
        "bytes": pa.binary(),
        "spans": pa.binary(),
    }
)
PAYLOAD_SCHEMA = "bucket int, columns binary, bytes binary, spans binary"
BUCKETS_PER_TASK = 16


def group_sizes(num_buckets: int, fan_out: int) -> list[int]:
    """Return the buckets per group after each shuffle, using as few shuffles as possible. The last size is 1."""
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    num_shuffles = 1
    while fan_out**num_shuffles < num_buckets:
        num_shuffles += 1
    min_fan_out = next(
        candidate
        for candidate in range(1, fan_out + 1)
        if candidate**num_shuffles >= num_buckets
    )
    return [min_fan_out**remaining for remaining in reversed(range(num_shuffles))]


def delivered(payloads: DataFrame, num_buckets: int, group_size: int) -> DataFrame:
    """Shuffle each payload to one of its group's tasks and sort each partition by `bucket`.

    The task chosen within a group depends only on the source partition, so routing is deterministic on retry.
    """
    num_tasks = min(
        num_buckets,
        max(
            get_shuffle_partitions(payloads.sparkSession),
            math.ceil(num_buckets / BUCKETS_PER_TASK),
        ),
    )
    group_start = col("bucket").cast("long")
    target_bucket = group_start + pmod(
        F.hash(spark_partition_id()), least(lit(group_size), num_buckets - group_start)
    )
    routed = payloads.withColumn(
        "task", floor(target_bucket * num_tasks / num_buckets).cast("int")
    )
    return (
        routed.repartitionById(num_tasks, "task")
        .drop("task")
        .sortWithinPartitions("bucket")
    )


def iter_payload_groups(
    batches: Iterable[pa.RecordBatch], max_bytes: float = math.inf
) -> Iterator[list[dict]]:
    """Group consecutive payloads by `bucket`, splitting a group once its uncompressed size reaches `max_bytes`."""
    for _, payloads in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("bucket")
    ):
        group, size = [], 0
        for payload in payloads:
            if size >= max_bytes:
                yield group
                group, size = [], 0
            group.append(payload)
            size += (
                zstandard.frame_content_size(payload["bytes"])
                if payload["bytes"]
                else len(payload["spans"])
            )
        yield group
