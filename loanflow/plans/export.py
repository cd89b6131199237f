"""Export the ledger as CSV, sorted by account and with row numbers, for manual review."""

from pyspark.sql import DataFrame

from loanflow.operators.calendar import Period
from loanflow.operators.frames import project_columns
from loanflow.operators.ledger import build_ledger_entries
from loanflow.operators.movements import with_movements
from loanflow.operators.ordering import (
    sort_into_stable_partitions,
    with_global_row_number,
    count_rows_per_partition,
)
from loanflow.operators.panel import POSITION_COLUMNS, build_active_panel
from loanflow.operators.sizing import sized_for
from loanflow.sources.runs import RunStore
from loanflow.sources.workspace import stage


def export_sorted_ledger(book: DataFrame, period: Period, output_dir: str) -> DataFrame:
    """Publish `sorted_ledger`. Reading its files in name order yields the entries in `row_no` order.

    Entries are ordered by account label (lexicographically), month, balance and measure. Only the
    account-months need sorting, since each generates its entries in order. They are staged first
    because a global sort reads its input twice.
    """
    spark = book.sparkSession
    positions = stage(
        project_columns(build_active_panel(book, period), *POSITION_COLUMNS)
    )
    with sized_for(spark, positions.count()), RunStore(
        spark, output_dir
    ).begin() as run:
        entries = build_ledger_entries(
            with_movements(
                sort_into_stable_partitions(positions, ["account", "month_id"])
            )
        )
        partition_sizes = count_rows_per_partition(entries)
        numbered_entries = with_global_row_number(entries, "row_no", partition_sizes)
        return run.store_csv(
            "sorted_ledger", numbered_entries, size=sum(partition_sizes.values())
        )
