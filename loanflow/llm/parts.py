"""Tables with numbered, bounded-size partitions that tasks read directly from shared storage.

Intended for data that many tasks need but that is too large to broadcast: it is shuffled and
written once, however often it is read. The shared storage must be accessible through `pyarrow.fs`.
"""

import re
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame

from loanflow.llm.shuffles import shuffle_cleanup
from loanflow.operators.frames import derive_columns
from loanflow.sources.folders import list_names, qualify_path
from loanflow.sources.tables import write_table
from loanflow.sources.workspace import new_scratch_path

PARTITION_PREFIX = "part="


class PartitionedTable(NamedTuple):
    """A reference to a stored table. `numbers` holds the ids of its non-empty partitions."""

    uri: str
    numbers: frozenset[int]

    def read(self, partition_id: int) -> pa.Table:
        """Read one partition. Raise if it is inaccessible, rather than return an empty table."""
        fs, path = FileSystem.from_uri(self.uri)
        tables = []
        for entry in fs.get_file_info(
            FileSelector(f"{path}/{PARTITION_PREFIX}{partition_id}")
        ):
            if entry.extension == "parquet":
                with pq.ParquetFile(entry.path, filesystem=fs) as file:
                    tables.append(file.read(use_threads=False))
        return pa.concat_tables(tables)


def write_partitioned(
    df: DataFrame, partition_expr: str, n_partitions: int
) -> PartitionedTable:
    """Write `df` in `n_partitions` partitions, assigned by the SQL expression `partition_expr`."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    with shuffle_cleanup(spark):
        write_table(
            derive_columns(df, part=partition_expr).repartition(n_partitions, "part"),
            path,
            ["part"],
        )
    partition_dirs = [
        name for name in list_names(spark, path) if name.startswith(PARTITION_PREFIX)
    ]
    partition_ids = frozenset(
        int(name.removeprefix(PARTITION_PREFIX)) for name in partition_dirs
    )
    return PartitionedTable(to_arrow_uri(qualify_path(spark, path)), partition_ids)


def to_arrow_uri(uri: str) -> str:
    """Rewrite Hadoop's `s3a` and `s3n` schemes to `s3`, since `pyarrow.fs` does not support them."""
    return re.sub("^s3[an]:", "s3:", uri)
