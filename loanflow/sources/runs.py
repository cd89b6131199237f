"""Atomic publishing of run outputs, with control totals for verification.

Each attempt writes to a new directory under `runs` and is committed by renaming a single small
commit file into it. Readers use the latest committed run. Nothing is overwritten, so an interrupted
or rejected run leaves the previous one intact, and readers can finish the run they started reading.
Cleanup of superseded runs is left to the storage retention policy.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from loanflow.operators.frames import (
    derive_columns,
    project_columns,
    row_hash,
    summarize,
    observe_metrics,
)
from loanflow.schemas import Schema
from loanflow.sources import folders, tables

COMMIT_FILE = "_COMMIT.json"


class NoPublishedRunError(FileNotFoundError):
    """Raised when an output directory has no committed run."""


@dataclass
class Run:
    """A single run's directory. `outputs` holds each table's format, schema and control totals."""

    spark: SparkSession
    folder: str
    facts: dict = field(default_factory=dict)
    outputs: dict[str, dict] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the path of a table in this run."""
        return f"{self.folder}/{name}"

    def store(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sums: Sequence[str] = (),
    ) -> DataFrame:
        """Write a Parquet table and read it back.

        Control totals are collected during the write: the row count, an order-independent
        checksum, and the sum of each column in `sums`.
        """
        write_fn = partial(tables.write_table, partition_by=partition_by)
        return self._write(name, df, "parquet", write_fn, sums)

    def store_csv(
        self, name: str, df: DataFrame, sums: Sequence[str] = (), size: int = 0
    ) -> DataFrame:
        """Like `store`, but write one CSV file per partition, preserving row order.

        `size` is the row count and determines whether the files are compressed.
        """
        return self._write(name, df, "csv", partial(tables.write_csv, size=size), sums)

    def export(self, name: str, table: str, **partition_exprs: str) -> DataFrame:
        """Export one of the run's tables as CSV, which must match the source's control totals.

        `partition_exprs` maps partition column names to SQL expressions.
        """
        df = self.read(table)
        if partition_exprs:
            df = derive_columns(df, **partition_exprs).hint(
                "rebalance", *partition_exprs
            )
        tables.write_csv(
            df,
            self.path(name),
            list(partition_exprs),
            self.outputs[table]["totals"]["rows"],
        )
        self.outputs[name] = self.outputs[table] | {"format": "csv"}
        return self.read(name)

    def read(self, name: str, **csv_options) -> DataFrame:
        """Read one of the run's tables using the schema it was written with."""
        metadata = self.outputs[name]
        if metadata["format"] == "csv":
            return tables.read_csv(
                self.spark, self.path(name), metadata["layout"], **csv_options
            )
        return tables.read_table(self.spark, self.path(name), metadata["layout"])

    def verify(self) -> dict[str, str]:
        """Check each table's control totals in one scan and return error messages by table name.

        Detects files that are missing, truncated, modified, or left over from another run.
        """
        errors = {
            name: self._problem(name, metadata)
            for name, metadata in self.outputs.items()
        }
        return {name: error for name, error in errors.items() if error}

    def _write(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        write_fn: Callable,
        sums: Sequence[str],
    ) -> DataFrame:
        schema = dict(df.dtypes)
        observed_df, observation = observe_metrics(
            _with_row_hash(df, schema), **_control_total_exprs(sums)
        )
        write_fn(project_columns(observed_df, *schema), self.path(name))
        self.outputs[name] = dict(
            format=file_format, layout=schema, sums=sums, totals=observation.get
        )
        return self.read(name)

    def _problem(self, name: str, metadata: dict) -> str:
        try:
            df = _with_row_hash(self.read(name, multiLine=True), metadata["layout"])
            actual = summarize(df, [], **_control_total_exprs(metadata["sums"])).first()
        except (PySparkException, Py4JJavaError):
            return "missing or unreadable"
        return "; ".join(
            f"{metric} is {actual[metric]}, expected {expected}"
            for metric, expected in metadata["totals"].items()
            if actual[metric] != expected
        )


class RunStore:
    """Manages a job's runs under its output directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = f"{output_dir}/runs"

    def committed(self) -> Iterator[Run]:
        """Yield committed runs, latest first."""
        for name in reversed(self._attempts()):
            if commit_record := folders.read_json_file(
                self.spark, f"{self.folder}/{name}/{COMMIT_FILE}"
            ):
                yield Run(self.spark, f"{self.folder}/{name}", **commit_record)

    def current(self) -> Run:
        """Return the latest committed run, or raise `NoPublishedRunError` if there is none."""
        if run := next(self.committed(), None):
            return run
        raise NoPublishedRunError(f"{self.folder} holds no complete run")

    @contextmanager
    def begin(self, **metadata) -> Iterator[Run]:
        """Start a run and commit it as the current one if the block exits without an error."""
        run_number = (
            max((int(name.partition("-")[0]) for name in self._attempts()), default=0)
            + 1
        )
        run = Run(
            self.spark,
            f"{self.folder}/{run_number:08}-{uuid.uuid4().hex[:8]}",
            metadata,
        )
        folders.create(self.spark, run.folder)
        yield run
        commit_record = {"facts": run.facts, "outputs": run.outputs}
        folders.write_json_file(self.spark, run.path(COMMIT_FILE), commit_record)

    def _attempts(self) -> list[str]:
        names = folders.list_names(self.spark, self.folder)
        return [name for name in names if name.partition("-")[0].isdecimal()]


def resolve_table_path(spark: SparkSession, path: str) -> str:
    """Resolve `<output_dir>/<table>` to its path in the current run; return other paths unchanged."""
    output_dir, separator, name = path.rstrip("/").rpartition("/")
    run = next(RunStore(spark, output_dir if separator else ".").committed(), None)
    return run.path(name) if run and name in run.outputs else path


def _with_row_hash(df: DataFrame, schema: Schema) -> DataFrame:
    """Add `row_hash`, treating the string NA as null because CSV cannot distinguish them."""
    column_exprs = (
        f"nullif({name}, '{tables.NULL_TOKEN}')" if dtype == "string" else name
        for name, dtype in schema.items()
    )
    return derive_columns(df, row_hash=row_hash(column_exprs))


def _control_total_exprs(sums: Sequence[str]) -> dict[str, str]:
    # Duplicate rows cancel out under XOR, so also sum the high bits of each hash.
    return {
        "rows": "count(*)",
        "checksum": "concat_ws('-', hex(bit_xor(row_hash)), hex(sum(shiftright(row_hash, 44))))",
        **{name: f"string(sum({name}))" for name in sums},
    }
