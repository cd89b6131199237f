"""Size partitions by row count, so that a larger book produces more tasks rather than larger ones.

By default, Spark uses a fixed number of shuffle partitions and coalesces them by compressed size.
Snapshots and ledger entries compress so well that a single task ends up sorting gigabytes of data.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from loanflow.session import configured, temporary_conf_defaults

ROWS_PER_TASK = 250_000
# Approximate size of ROWS_PER_TASK snapshots in a shuffle, and of their ledger entries in Parquet.
BYTES_PER_TASK = 8 << 20
# A task writing to at most this many directories keeps a file open for each instead of sorting its rows.
MAX_OPEN_FILES = 16
# Tasks that only stream rows between files buffer nothing, so their input can be this many times larger.
SCAN_SIZE_MULTIPLIER = 4

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
LOW_DISK_USAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES + 1),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def repartition_by_size(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Repartition by `keys` for a downstream window or aggregation, given an estimated row count.

    This replaces the downstream shuffle and applies regardless of when the result is evaluated.
    """
    if rows <= ROWS_PER_TASK:
        return df
    return df.repartition(_estimate_num_partitions(df.sparkSession, rows), *keys)


@contextmanager
def sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Tune the scans, shuffles and writes that run within the block for an estimated row count."""
    sizing_conf = {
        SHUFFLE_PARTITIONS_KEY: str(
            max(
                _estimate_num_partitions(spark, rows),
                int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
            )
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(BYTES_PER_TASK),
        "spark.sql.files.maxPartitionBytes": str(BYTES_PER_TASK),
        "spark.sql.files.openCostInBytes": str(BYTES_PER_TASK // 32),
    }
    with temporary_conf_defaults(spark, LOW_DISK_USAGE_CONF):
        with configured(spark, sizing_conf if rows > ROWS_PER_TASK else {}):
            yield


def large_scan_partitions(spark: SparkSession) -> AbstractContextManager:
    """Increase the scan partition size within the block to write fewer, larger files."""
    return configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(
                SCAN_SIZE_MULTIPLIER * BYTES_PER_TASK
            )
        },
    )


def fits_one_scan_partition(rows: int) -> bool:
    """Return whether the row count fits in a single partition under `large_scan_partitions`."""
    return rows <= SCAN_SIZE_MULTIPLIER * ROWS_PER_TASK


def _estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Round the partition count up to a multiple of the core count to avoid idle cores in the last wave."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * math.ceil(rows / (ROWS_PER_TASK * num_cores))
