"""Version the ledger at every monthly close to support point-in-time reads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanflow.operators.frames import project_columns
from loanflow.operators.sizing import sized_for
from loanflow.operators.versions import build_ledger_versions
from loanflow.schemas import LEDGER_SCHEMA
from loanflow.sources.runs import RunStore


def write_history(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Publish `ledger_history` from raw snapshots, partitioned by the close that added each entry."""
    spark = snapshots.sparkSession
    with sized_for(spark, snapshots.count()), RunStore(
        spark, output_dir
    ).begin() as run:
        return run.store(
            "ledger_history", build_ledger_versions(snapshots), ["known_from"]
        )


def read_ledger_as_of(
    spark: SparkSession, output_dir: str, as_of_date: date
) -> DataFrame:
    """Read the ledger as of the last close on or before `as_of_date`, pruning later partitions."""
    history = RunStore(spark, output_dir).current().read("ledger_history")
    as_of_filter = f"known_from <= DATE '{as_of_date}' AND (known_to IS NULL OR known_to > DATE '{as_of_date}')"
    return project_columns(history.filter(as_of_filter), *LEDGER_SCHEMA)
