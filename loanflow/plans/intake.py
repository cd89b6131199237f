"""Ingest snapshots: load servicer files, and split raw rows into the book and a quarantine.

Each step either publishes its own run (see `sources.runs`) or adds its tables to the run of a
larger job. Downstream jobs treat a missing account as repaid, so they must never see a partial book.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loanflow.functions.months import SNAPSHOT_MONTH
from loanflow.operators.calendar import Period, write_and_observe_period
from loanflow.operators.validation import (
    filter_accepted_rows,
    get_rejected_rows,
    classify_snapshots,
)
from loanflow.sources import servicer_files
from loanflow.sources.runs import NoPublishedRunError, Run, RunStore


class IngestResult(NamedTuple):
    """The stored output of an ingest step: accepted rows, and rejected rows with a reason."""

    accepted: DataFrame
    rejected: DataFrame


class ValidationResult(NamedTuple):
    """The stored book, the quarantined rows, and the period that the book covers."""

    accepted: DataFrame
    rejected: DataFrame
    period: Period


def load_files(spark: SparkSession, input_dir: str, output_dir: str) -> IngestResult:
    """Load a directory of CSV snapshot files and publish it as the `lines` table."""
    with RunStore(spark, output_dir).begin() as run:
        return load_files_into_run(run, input_dir, names_dir=output_dir)


def load_files_into_run(run: Run, input_dir: str, names_dir: str) -> IngestResult:
    """Load a directory of CSV snapshot files into the `lines` table of an existing run.

    One pass writes the typed table (`outcome=loaded`) and the quarantine (`outcome=rejected`).
    The names of restored files are looked up under `names_dir`.
    """
    with servicer_files.small_file_packing(run.spark):
        raw_lines = servicer_files.read_lines(run.spark.read, input_dir)
        parsed_lines = run.store(
            "lines", servicer_files.parse_lines(raw_lines, names_dir), ["outcome"]
        )
    return IngestResult(
        servicer_files.filter_loaded_lines(parsed_lines),
        servicer_files.filter_rejected_lines(parsed_lines),
    )


def validate_snapshots(
    snapshots: DataFrame, output_dir: str, *, by_month: bool = False
) -> ValidationResult:
    """Validate raw snapshots and publish the book and its quarantine atomically."""
    with RunStore(snapshots.sparkSession, output_dir).begin() as run:
        return validate_into_run(run, snapshots, by_month=by_month)


def validate_into_run(
    run: Run, snapshots: DataFrame, *, by_month: bool = False
) -> ValidationResult:
    """Add the book to a run as `snapshots/verdict=accepted`, and the rest as `rejected_snapshots`.

    `by_month` also partitions the book by year and month, so that readers can prune partitions.
    """
    partition_columns = ["verdict", "year", "mth"] if by_month else ["verdict"]
    classified, period = write_and_observe_period(
        classify_snapshots(snapshots),
        lambda df: run.store("snapshots", df, partition_columns),
        month=f"if(verdict = 'accepted', {SNAPSHOT_MONTH}, NULL)",
    )
    rejected = run.store("rejected_snapshots", get_rejected_rows(snapshots, classified))
    return ValidationResult(filter_accepted_rows(classified), rejected, period)


def read_validated_book(spark: SparkSession, validated_dir: str) -> DataFrame:
    """Read the book from the current run. It stays readable after a later run is published."""
    run = RunStore(spark, validated_dir).current()
    if "snapshots" not in run.outputs:
        raise NoPublishedRunError(f"{run.folder} holds no validated book")
    return filter_accepted_rows(run.read("snapshots"))
