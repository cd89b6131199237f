"""Backfill a ledger as December-to-December runs, so that base balances reset every year.

Each year is derived from its own snapshots and those of the previous December, and written to
`ledger/year=<year>`. A marker records the checksum of those snapshots, and the year is considered
up to date as long as the book still matches that checksum.
"""

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from loanflow.functions.months import month_id
from loanflow.operators.calendar import Period, filter_to_period, with_month
from loanflow.operators.frames import content_checksum, summarize
from loanflow.operators.ledger import build_ledger
from loanflow.operators.sizing import sized_for
from loanflow.schemas import LEDGER_SCHEMA, SNAPSHOT_SCHEMA
from loanflow.sources import folders
from loanflow.sources.incremental import PartedTable


def open_yearly_ledger(spark: SparkSession, output_dir: str) -> PartedTable:
    """Open the ledger table; `finished()` lists its years and `read()` returns their entries."""
    return PartedTable(spark, f"{output_dir}/ledger", LEDGER_SCHEMA, "year")


def backfill(
    book: DataFrame,
    output_dir: str,
    years: Iterable[int] | None = None,
    *,
    redo: bool = False,
) -> list[int]:
    """Backfill the given years (all by default) and return the years written.

    Years without snapshots are skipped, as are up-to-date years unless `redo` is set. An
    interrupted backfill therefore resumes, and a rerun on a newer book rewrites only changed years.
    """
    spark = book.sparkSession
    ledger = open_yearly_ledger(spark, output_dir)
    aggregations = {"digest": content_checksum(SNAPSHOT_SCHEMA), "size": "count(*)"}
    monthly_stats = sorted(
        summarize(with_month(book), ["month_id"], **aggregations).collect()
    )
    checksums, row_counts = (
        {row.month_id: row[name] for row in monthly_stats} for name in aggregations
    )
    available_years = {month // 12 for month in checksums}
    written_years = []
    for year in sorted(
        available_years if years is None else available_years.intersection(years)
    ):
        input_months = [
            month for month in checksums if 0 <= month - month_id(year - 1, 12) <= 12
        ]
        input_checksum = hashlib.sha256(
            " ".join(map(checksums.get, input_months)).encode()
        ).hexdigest()
        marker_path = f"{ledger.folder(year)}/_built_from_{input_checksum}"
        if redo or not (ledger.has(year) and folders.exists(spark, marker_path)):
            period = Period(input_months[0], input_months[-1])
            entries = build_ledger(filter_to_period(book, period), period)
            with sized_for(spark, sum(map(row_counts.get, input_months))):
                ledger.write(year, entries.filter(f"year = {year}"))
            folders.create(spark, marker_path)
            written_years.append(year)
    return written_years
