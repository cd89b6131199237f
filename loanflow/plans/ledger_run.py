"""The main ledger job, which reads snapshots from a Parquet table or from CSV files.

All outputs of a run are published in one commit (see `sources.runs`). A rerun replaces them
atomically on success and leaves them unchanged on failure.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loanflow.functions.months import year_of
from loanflow.operators import validation
from loanflow.operators.calendar import Period
from loanflow.operators.frames import derive_columns, project_columns, union_by_name
from loanflow.operators.ledger import build_ledger_entries
from loanflow.operators.movements import (
    filter_unreconciled,
    build_wide_table,
    with_movements,
)
from loanflow.operators.panel import (
    POSITION_COLUMNS,
    build_active_panel,
    build_dense_panel,
)
from loanflow.operators.replication import replicate_book
from loanflow.operators.sizing import (
    fits_one_scan_partition,
    large_scan_partitions,
    sized_for,
)
from loanflow.operators.write_offs import convert_write_offs_to_monthly
from loanflow.plans.intake import load_files_into_run, validate_into_run
from loanflow.reports.ledger_audits import continuity_breaks
from loanflow.sources.runs import Run, RunStore
from loanflow.sources.workspace import stage

ALLOWED_CARRY_COLUMNS = ("ccy", "unit")


class LedgerRun(NamedTuple):
    """A run's outputs, read back from storage. `findings` holds its consistency check results."""

    ledger: DataFrame
    ledger_csv: DataFrame
    rejected: DataFrame
    findings: DataFrame


def run_ledger(
    spark: SparkSession,
    snapshots_path: str,
    output_dir: str,
    carry: Sequence[str] = (),
    units: DataFrame | None = None,
) -> LedgerRun:
    """Build the ledger from a Parquet table of raw snapshots.

    Writes `ledger` (Parquet, partitioned by year and month), `ledger_csv`, the quarantine
    `rejected_snapshots` and `unreconciled`: the account-months whose entries do not reconcile. All
    use one staging table, which holds both positions and conflicts from a single shuffle by account.

    `carry` lists columns from `ALLOWED_CARRY_COLUMNS` to add to the ledger. If the reporting
    `units` are given, their year-to-date write-offs are converted to monthly amounts first.
    """
    snapshots = spark.read.parquet(snapshots_path)
    profile = validation.profile_snapshots(snapshots)
    period = validation.get_accepted_period(snapshots, profile)

    def build_positions_and_conflicts(classified: DataFrame) -> DataFrame:
        book = validation.filter_accepted_rows(classified)
        if units is not None:
            book = convert_write_offs_to_monthly(book, units)
        return union_by_name(
            project_columns(
                build_active_panel(book, period),
                *POSITION_COLUMNS,
                *carry,
                verdict="'accepted'",
            ),
            project_columns(
                classified.filter("verdict = 'conflict'"),
                "verdict",
                conflict="struct(*)",
            ),
        )

    row_count = snapshots.count()
    with sized_for(spark, row_count), RunStore(spark, output_dir).begin() as run:
        classified_dfs = validation.classify_snapshots_by_partitioning(
            snapshots, profile
        )
        staged = _stage_by_year(
            union_by_name(*map(build_positions_and_conflicts, classified_dfs))
        )
        conflicts = project_columns(staged.filter("verdict = 'conflict'"), "conflict.*")
        positions = project_columns(
            staged.filter("verdict = 'accepted'"), *POSITION_COLUMNS, *carry, "year"
        )
        unreconciled = project_columns(
            filter_unreconciled(positions),
            "account AS cust",
            "date",
            "gca_ch",
            "ecl_ch",
        )
        rejected = run.store(
            "rejected_snapshots", validation.get_rejected_rows(snapshots, conflicts)
        )
        ledger, ledger_csv = _write_ledger_entries(
            run, positions, period, row_count, carry
        )
        return LedgerRun(
            ledger, ledger_csv, rejected, run.store("unreconciled", unreconciled)
        )


def run_ledger_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    copies: int = 1,
    carry: Sequence[str] = (),
    units: DataFrame | None = None,
) -> LedgerRun:
    """Build the ledger from a directory of CSV snapshot files, using `copies` copies of the book.

    Writes the loaded and rejected lines, the validated snapshots and their quarantine, `ledger`,
    `ledger_csv`, and `continuity_breaks`: closing balances that differ from the next opening
    balance. See `run_ledger` for `carry` and `units`.
    """
    with RunStore(spark, output_dir).begin() as run:
        snapshots = load_files_into_run(run, input_dir, names_dir=output_dir).accepted
        book, rejected, period = validate_into_run(run, snapshots)
        replicated = replicate_book(book, copies)
        if units is not None:
            replicated = convert_write_offs_to_monthly(replicated, units)
        row_count = copies * book.count()
        with sized_for(spark, row_count):
            positions = _stage_by_year(
                project_columns(
                    build_active_panel(replicated, period), *POSITION_COLUMNS, *carry
                )
            )
            ledger, ledger_csv = _write_ledger_entries(
                run, positions, period, row_count, carry
            )
            findings = run.store("continuity_breaks", continuity_breaks(ledger, period))
        return LedgerRun(ledger, ledger_csv, rejected, findings)


def run_wide_table(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Validate raw snapshots and publish `wide_movements`, with one row per account and month."""
    spark = snapshots.sparkSession
    with sized_for(spark, snapshots.count()), RunStore(
        spark, output_dir
    ).begin() as run:
        book, _, period = validate_into_run(run, snapshots)
        return run.store(
            "wide_movements",
            build_wide_table(with_movements(build_dense_panel(book, period))),
        )


def _stage_by_year(df: DataFrame) -> DataFrame:
    return stage(derive_columns(df, year=year_of()), ["year"])


def _write_ledger_entries(
    run: Run,
    positions: DataFrame,
    period: Period,
    estimated_rows: int,
    carry: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Build and write ledger entries for about `estimated_rows` account-months staged by year.

    A small book is rebalanced by month, so that each month produces only a few files. A large one
    is scanned year by year instead: each task then handles at most twelve months and keeps a file
    open for each, which avoids a shuffle and a sort.
    """
    if fits_one_scan_partition(estimated_rows):
        account_months = project_columns(positions, *POSITION_COLUMNS, *carry).hint(
            "rebalance", "month_id"
        )
    else:
        yearly_positions = [
            positions.filter(f"year = {year}") for year in period.years()
        ] or [positions]
        account_months = project_columns(
            union_by_name(*yearly_positions), *POSITION_COLUMNS, *carry
        )
    entries = build_ledger_entries(with_movements(account_months), carry)
    with large_scan_partitions(run.spark):
        ledger = run.store("ledger", entries, ["year", "month"])
    return ledger, run.export("ledger_csv", "ledger")
