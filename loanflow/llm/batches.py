"""Helpers for running numpy code in Spark tasks over Arrow batches of bounded size."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, explode, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanflow.llm.arrays import run_start_mask

Batches = Iterable[pa.RecordBatch]
# A task maps a partition's batches to output batches, each an iterable of columns in schema order.
Outputs = Iterable[Iterable]
Task = Callable[[Batches], Outputs]


def encode_utf8(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("binary"), lit(b""))


def map_batches(df: DataFrame, task: Task, schema: str) -> DataFrame:
    """Apply `task` to each partition's Arrow batches and return its output rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _to_record_batches(task(batches), arrow_schema), schema
    )


def with_task_columns(
    df: DataFrame, task: Task, schema: str, /, **inputs: Column
) -> DataFrame:
    """Add or replace columns with the output of a task that returns one row per input row.

    Only `inputs` are sent to Python. The UDF call is wrapped in `explode` so that Spark cannot
    inline it into a downstream filter and evaluate it twice.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @arrow_udf(output_schema)
    def run(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _to_record_batches(
            task(map(pa.RecordBatch.from_struct_array, struct_arrays)), arrow_schema
        ):
            yield batch.to_struct_array()

    udf_result = run(struct(*(column.alias(name) for name, column in inputs.items())))
    temp_col = temp_column_name()
    output_cols = {name: col(temp_col)[name] for name in output_schema.names}
    return (
        df.withColumn(temp_col, explode(array(udf_result)))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"_{uuid.uuid4().hex}"


def split_batches(
    batches: Batches, size: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most `size` bytes of `column`, not counting each slice's first row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(end_offsets // size)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def coalesce_batches(batches: Batches, min_rows: int) -> Iterator[pa.RecordBatch]:
    """Combine consecutive batches to at least `min_rows` rows each. The last may be smaller."""
    pending, row_count = [], 0
    for batch in batches:
        pending.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.concat_batches(pending)
            pending, row_count = [], 0
    if row_count:
        yield pa.concat_batches(pending)


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Iterate over rows as dicts, for logic that cannot be vectorized."""
    return (row for batch in batches for row in batch.to_pylist())


def batch_rows(rows: Iterator[tuple], size: int = 4096) -> Outputs:
    """Group rows into columnar task output batches of up to `size` rows."""
    while batch := list(islice(rows, size)):
        yield zip(*batch)


def _to_record_batches(
    outputs: Outputs, arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in outputs:
        arrays = [
            (
                column.cast(dtype)
                if isinstance(column, pa.Array)
                else pa.array(column, dtype)
            )
            for column, dtype in zip(columns, arrow_schema.types, strict=True)
        ]
        yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
