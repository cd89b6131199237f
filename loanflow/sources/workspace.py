"""Scratch space that survives the loss of any executor: the folder in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from loanflow.sources.tables import store

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 << 20
VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="loanflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_path(spark: SparkSession, job: str) -> str:
    """Return a unique path in shared storage for a run with no output directory."""
    return f"{get_checkpoint_dir(spark)}/loanflow/results/{job}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate data, separate from results so it can expire sooner."""
    return f"{get_checkpoint_dir(spark)}/loanflow/scratch/{uuid.uuid4().hex}"


def stage(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a large DataFrame as a compact Parquet table in shared storage."""
    return store(frame, new_scratch_path(frame.sparkSession), partition_by)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, preserving its partitioning."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_lookup(frame: DataFrame) -> DataFrame:
    """Checkpoint the lookup side of a join and mark it for broadcast if it is small enough.

    Broadcasting avoids shuffling the other side. Above the size limits, the join shuffles as usual.
    """
    return broadcast_if_small(checkpoint(frame))


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Mark a materialized DataFrame for broadcast if it is small enough."""
    return broadcast(stored) if is_broadcastable(stored) else stored


def is_broadcastable(stored: DataFrame) -> bool:
    """Return whether the row count and variable-width column size are within the broadcast limits."""
    variable_width_cols = [
        name for name, dtype in stored.dtypes if dtype.startswith(VARIABLE_WIDTH_TYPES)
    ]
    size_exprs = [
        f"nvl(sum(octet_length(string(`{name}`))), 0)" for name in variable_width_cols
    ]
    row_count, *column_bytes = stored.selectExpr("count(*)", *size_exprs).first()
    return row_count <= MAX_BROADCAST_ROWS and sum(column_bytes) <= MAX_BROADCAST_BYTES
