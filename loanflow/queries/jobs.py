"""Batch jobs for ingestion, validation, ledger builds, monthly closes and restatements."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from loanflow.operators.calendar import EMPTY_PERIOD, Period, write_and_observe_period
from loanflow.operators.ledger import build_ledger
from loanflow.operators.replication import replicate_book
from loanflow.operators.sizing import sized_for
from loanflow.operators.validation import get_rejected_rows, classify_snapshots
from loanflow.plans import financial_years, intake, journal, ledger_run
from loanflow.plans.audit import run_audit
from loanflow.plans.eliminations import run_eliminations
from loanflow.plans.export import export_sorted_ledger
from loanflow.plans.monthly_close import MonthlyClose
from loanflow.plans.release import ReleaseRefused, ReleaseStore
from loanflow.plans.restatement import (
    CorrectedBook,
    RestatedLedger,
    effect_of_corrections,
)
from loanflow.plans.version_history import write_history
from loanflow.queries.inputs import read_book_and_period, read_book, read_snapshots
from loanflow.sources.runs import RunStore
from loanflow.sources.servicer_files import restore_archived_files
from loanflow.sources.tables import read_source, source_path, store, write_table
from loanflow.sources.workspace import new_run_path, new_scratch_path, stage

VOLUME_COPIES = 5


def movement_ledger(
    spark: SparkSession, book_dir: str, output_dir: str = ""
) -> DataFrame:
    """Build the ledger of monthly movements between each account's opening and closing balances."""
    output_dir = output_dir or new_run_path(spark, "ledger")
    return ledger_run.run_ledger(
        spark, source_path(book_dir, "loan_snapshots"), output_dir
    ).ledger


def ledger_with_monthly_write_offs(
    spark: SparkSession, book_dir: str, output_dir: str = ""
) -> DataFrame:
    """Build the ledger, converting year-to-date write-offs to monthly to avoid double counting."""
    output_dir = output_dir or new_run_path(spark, "ledger")
    snapshots_path = source_path(book_dir, "loan_snapshots")
    units = read_source(spark, book_dir, "reporting_units")
    return ledger_run.run_ledger(spark, snapshots_path, output_dir, units=units).ledger


def ledger_run_from_csv(
    spark: SparkSession,
    book_dir: str,
    output_dir: str = "",
    copies: int = VOLUME_COPIES,
) -> DataFrame:
    """Build the ledger from servicer files, replicated for volume, and read back its CSV export."""
    output_dir = output_dir or new_run_path(spark, "ledger-from-files")
    csv_dir = _restore_csv_files(spark, book_dir, output_dir)
    return ledger_run.run_ledger_from_files(
        spark, csv_dir, output_dir, copies
    ).ledger_csv


def wide_movements(
    spark: SparkSession, book_dir: str, output_dir: str = ""
) -> DataFrame:
    """Build one row per account and month with balances, all twenty movements and both checks."""
    output_dir = output_dir or new_run_path(spark, "wide-table")
    return ledger_run.run_wide_table(read_snapshots(spark, book_dir), output_dir)


def snapshot_csv_load(
    spark: SparkSession, book_dir: str, output_dir: str = ""
) -> DataFrame:
    """Load the servicer files and return the successfully parsed lines as typed snapshots."""
    output_dir = output_dir or new_run_path(spark, "file-load")
    csv_dir = _restore_csv_files(spark, book_dir, output_dir)
    return intake.load_files(spark, csv_dir, output_dir).accepted


def rejected_csv_lines(
    spark: SparkSession, book_dir: str, output_dir: str = ""
) -> DataFrame:
    """Return the quarantined CSV lines with rejection reasons, to send back to the servicers."""
    output_dir = output_dir or new_run_path(spark, "file-load")
    csv_dir = _restore_csv_files(spark, book_dir, output_dir)
    return intake.load_files(spark, csv_dir, output_dir).rejected


def accepted_snapshots(
    spark: SparkSession, book_dir: str, output_dir: str = ""
) -> DataFrame:
    """Publish the validated book, with one snapshot per account and month."""
    output_dir = output_dir or new_run_path(spark, "validation")
    return intake.validate_snapshots(
        read_snapshots(spark, book_dir), output_dir
    ).accepted


def rejected_snapshots(
    spark: SparkSession, book_dir: str, output_dir: str = ""
) -> DataFrame:
    """Publish the quarantined snapshots with rejection reasons, for the submitters to fix."""
    snapshots = read_snapshots(spark, book_dir)
    with RunStore(
        spark, output_dir or new_run_path(spark, "quarantine")
    ).begin() as run:
        return run.store(
            "rejected_snapshots",
            get_rejected_rows(snapshots, classify_snapshots(snapshots)),
        )


def replicated_book(
    spark: SparkSession,
    book_dir: str,
    output_dir: str = "",
    copies: int = VOLUME_COPIES,
) -> DataFrame:
    """Replicate the book under new account ids for volume testing."""
    book = stage(read_book(spark, book_dir))
    with RunStore(
        spark, output_dir or new_run_path(spark, "replication")
    ).begin() as run:
        return run.store("replicated_book", replicate_book(book, copies))


def monthly_close(
    spark: SparkSession, book_dir: str, output_dir: str = ""
) -> DataFrame:
    """Build the ledger by closing all earlier months in one run and the latest month in another."""
    output_dir = output_dir or new_run_path(spark, "monthly-close")
    book, period = write_and_observe_period(
        read_book(spark, book_dir), lambda df: store(df, f"{output_dir}/book", ["year"])
    )
    close_job = MonthlyClose(spark, output_dir)
    if period != EMPTY_PERIOD:
        close_job.close_months(book, Period(period.first, period.last - 1))
        close_job.close_months(book, Period(period.last, period.last))
    return close_job.ledger()


def ledger_by_financial_year(
    spark: SparkSession, book_dir: str, output_dir: str = ""
) -> DataFrame:
    """Build the ledger from December-to-December runs, so base balances reset every year."""
    output_dir = output_dir or new_run_path(spark, "financial-years")
    book = store(read_book(spark, book_dir), f"{output_dir}/book", ["year"])
    financial_years.backfill(book, output_dir)
    years = [year for (year,) in book.select("year").distinct().collect()]
    return financial_years.open_yearly_ledger(spark, output_dir).read(years)


def corrected_snapshots(
    spark: SparkSession, book_dir: str, output_dir: str = ""
) -> DataFrame:
    """Merge the corrections feed into the stored book and return the corrected snapshots."""
    book = CorrectedBook(spark, output_dir or new_run_path(spark, "corrections"))
    book.initialise(read_book(spark, book_dir))
    book.merge(read_source(spark, book_dir, "snapshot_corrections"))
    return book.snapshots()


def ledger_restatement(
    spark: SparkSession, book_dir: str, output_dir: str = ""
) -> DataFrame:
    """Apply the corrections and return the ledger adjustments, including downstream effects."""
    output_dir = output_dir or new_run_path(spark, "restatement")
    book = CorrectedBook(spark, output_dir)
    ledger = RestatedLedger(spark, output_dir)
    accepted = read_book(spark, book_dir)
    is_first_run = book.table.version() < 0
    book.initialise(accepted)
    ledger.catch_up(book)
    book.merge(read_source(spark, book_dir, "snapshot_corrections"))
    ledger.catch_up(book)
    return (
        ledger.adjustments() if is_first_run else effect_of_corrections(accepted, book)
    )


def sorted_ledger_export(
    spark: SparkSession, book_dir: str, output_dir: str = ""
) -> DataFrame:
    """Export the ledger to CSV, sorted by account with sequential row numbers, and read it back."""
    output_dir = output_dir or new_run_path(spark, "export")
    book, period = read_book_and_period(spark, book_dir)
    return export_sorted_ledger(book, period, output_dir)


def ledger_audit(spark: SparkSession, book_dir: str, output_dir: str = "") -> DataFrame:
    """Audit the archived ledger and return the monthly results of all six checks for sign-off."""
    output_dir = output_dir or new_run_path(spark, "audit")
    return run_audit(spark, source_path(book_dir, "ledger_archive"), output_dir)


def ledger_release(
    spark: SparkSession, book_dir: str, output_dir: str = ""
) -> DataFrame:
    """Try to release the original, restated and archived ledgers in order; return each status."""
    releases = ReleaseStore(spark, output_dir or new_run_path(spark, "releases"))
    scratch_dir = new_scratch_path(spark)
    book = CorrectedBook(spark, scratch_dir)
    ledger_paths = {name: f"{scratch_dir}/{name}" for name in ("original", "restated")}
    with sized_for(spark, read_snapshots(spark, book_dir).count()):
        book.initialise(read_book(spark, book_dir))
        book.merge(read_source(spark, book_dir, "snapshot_corrections"))
        for version, path in enumerate(ledger_paths.values()):
            write_table(
                build_ledger(book.snapshots(version), book.period(version)), path
            )
    for name, path in (
        ledger_paths | {"archive": source_path(book_dir, "ledger_archive")}
    ).items():
        with suppress(ReleaseRefused):
            releases.offer(path, name)
    return releases.status()


def ledger_version_history(
    spark: SparkSession, book_dir: str, output_dir: str = ""
) -> DataFrame:
    """Publish the ledger entries from every monthly close, each with its validity period."""
    snapshots = read_source(spark, book_dir, "loan_snapshots")
    return write_history(snapshots, output_dir or new_run_path(spark, "ledger-history"))


def movement_journal(
    spark: SparkSession, book_dir: str, output_dir: str = ""
) -> DataFrame:
    """Export the movements as balanced double-entry journals per unit, currency and month."""
    units = read_source(spark, book_dir, "reporting_units")
    lines = journal.build_journal_lines(*read_book_and_period(spark, book_dir), units)
    return journal.export_journals(lines, output_dir or new_run_path(spark, "journal"))


def unit_move_eliminations(
    spark: SparkSession, book_dir: str, output_dir: str = ""
) -> DataFrame:
    """Build group elimination entries for spurious movements of loans that moved between units."""
    output_dir = output_dir or new_run_path(spark, "eliminations")
    return run_eliminations(
        *write_and_observe_period(read_book(spark, book_dir), stage), output_dir
    )


def _restore_csv_files(spark: SparkSession, book_dir: str, output_dir: str) -> str:
    csv_dir = new_scratch_path(spark)
    restore_archived_files(
        read_source(spark, book_dir, "snapshot_lines"), csv_dir, output_dir
    )
    return csv_dir
