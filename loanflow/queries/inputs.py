"""Input readers shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from loanflow.operators.calendar import Period
from loanflow.operators.validation import (
    get_accepted_snapshots,
    get_accepted_period,
    profile_snapshots,
)
from loanflow.schemas import SNAPSHOT_SCHEMA, enforce_schema
from loanflow.sources.tables import source_path


def read_snapshots(spark: SparkSession, book_dir: str) -> DataFrame:
    """Read the 14 snapshot columns of `loan_snapshots`, as submitted by the reporting units."""
    table_name = "loan_snapshots"
    return enforce_schema(
        spark.read.parquet(source_path(book_dir, table_name)),
        SNAPSHOT_SCHEMA,
        table_name,
    )


def read_book(spark: SparkSession, book_dir: str) -> DataFrame:
    """Read the accepted snapshots, with one row per account and month."""
    return get_accepted_snapshots(read_snapshots(spark, book_dir))


def read_book_and_period(
    spark: SparkSession, book_dir: str
) -> tuple[DataFrame, Period]:
    """Return the accepted snapshots and the period they cover."""
    snapshots = read_snapshots(spark, book_dir)
    profile = profile_snapshots(snapshots)
    return get_accepted_snapshots(snapshots, profile), get_accepted_period(
        snapshots, profile
    )
