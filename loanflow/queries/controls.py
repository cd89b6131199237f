"""Data quality checks on submitted snapshots, audits of a stored ledger, and sign-off controls."""

from pyspark.sql import DataFrame, SparkSession

from loanflow.queries.inputs import read_book_and_period, read_book, read_snapshots
from loanflow.reports import ledger_audits, sign_off, submissions
from loanflow.sources.tables import read_source


def continuity_breaks(spark: SparkSession, book_dir: str) -> DataFrame:
    """Find archived closing balances that differ from the next month's opening balance."""
    return ledger_audits.continuity_breaks(
        read_source(spark, book_dir, "ledger_archive")
    )


def category_proof_breaks(spark: SparkSession, book_dir: str) -> DataFrame:
    """Find archived account-months that do not reconcile within a category."""
    return ledger_audits.category_proof_breaks(
        read_source(spark, book_dir, "ledger_archive")
    )


def transfer_leg_breaks(spark: SparkSession, book_dir: str) -> DataFrame:
    """Find archived transfers whose legs are missing, duplicated, misposted or unequal."""
    return ledger_audits.transfer_leg_breaks(
        read_source(spark, book_dir, "ledger_archive")
    )


def snapshot_quality_profile(spark: SparkSession, book_dir: str) -> DataFrame:
    """Profile each unit's raw snapshots against the input format and sign conventions."""
    return submissions.profile_data_quality(read_snapshots(spark, book_dir))


def unit_submission_status(spark: SparkSession, book_dir: str) -> DataFrame:
    """Classify each unit's monthly submission as missing, thin (low volume) or complete."""
    book, period = read_book_and_period(spark, book_dir)
    return submissions.compute_submission_status(book, period)


def reporting_gaps(spark: SparkSession, book_dir: str) -> DataFrame:
    """Find ranges of consecutive unreported months within an account's lifetime."""
    return submissions.reporting_gaps(read_book(spark, book_dir))


def unit_moves(spark: SparkSession, book_dir: str) -> DataFrame:
    """Find loans that moved from one reporting unit to another."""
    return submissions.unit_moves(read_book(spark, book_dir))


def reported_versus_final(spark: SparkSession, book_dir: str) -> DataFrame:
    """Compare each month's totals at the reporting deadline with its final totals."""
    return submissions.reported_versus_final(
        read_source(spark, book_dir, "loan_snapshots")
    )


def reconciliation_gaps(spark: SparkSession, book_dir: str) -> DataFrame:
    """Find account-months that do not reconcile, with the cause of each gap."""
    book, period = read_book_and_period(spark, book_dir)
    return sign_off.reconciliation_gaps(book, period)


def write_off_tie_out(spark: SparkSession, book_dir: str) -> DataFrame:
    """Reconcile reported write-offs against the approvals register, by account and month."""
    units = read_source(spark, book_dir, "reporting_units")
    approvals = read_source(spark, book_dir, "write_off_approvals")
    return sign_off.write_off_tie_out(read_book(spark, book_dir), units, approvals)


def remeasurement_outliers(spark: SparkSession, book_dir: str) -> DataFrame:
    """Find accounts whose remeasurement is an outlier within their peer group."""
    book, period = read_book_and_period(spark, book_dir)
    return sign_off.find_remeasurement_outliers(book, period)


def audit_sample(spark: SparkSession, book_dir: str) -> DataFrame:
    """Select a deterministic monetary-unit sample of year-end balances."""
    return sign_off.select_audit_sample(read_book(spark, book_dir))
