"""Intermediate ledger calculations per account and month, one query per accounting rule."""

from pyspark.sql import DataFrame, SparkSession

from loanflow.operators.calendar import build_month_calendar
from loanflow.operators.frames import project_columns
from loanflow.operators.movements import FLOW_TYPES, with_movements
from loanflow.operators.panel import build_dense_panel
from loanflow.operators.write_offs import with_monthly_write_offs
from loanflow.queries.inputs import read_book_and_period, read_book
from loanflow.schemas import ACCOUNT_KEY, SNAPSHOT_SCHEMA
from loanflow.sources.tables import read_source


def reporting_calendar(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return every month of the period, with a base-month flag and the reported account count."""
    book, period = read_book_and_period(spark, book_dir)
    return build_month_calendar(book, period)


def dense_panel(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return one snapshot per account and month, with attributes filled and missing amounts as 0."""
    closing_exprs = {
        name: f"{name}_cl AS {name}" for name in ("gca", "bal", "ecl", "wof")
    }
    return _select_movement_columns(
        spark,
        book_dir,
        "observed",
        *(closing_exprs.get(name, name) for name in SNAPSHOT_SCHEMA),
    )


def disclosure_category(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the category derived from each row and the account's closing category."""
    return _select_movement_columns(spark, book_dir, "own_ctgy", "ctgy_cl")


def opening_balances(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the opening and closing amounts and categories, and the base-month balance."""
    opening_cols = ("gca_op", "bal_op", "ecl_op", "ctgy_op")
    closing_cols = ("gca_cl", "bal_cl", "ecl_cl", "wof_cl", "ctgy_cl")
    return _select_movement_columns(
        spark, book_dir, *opening_cols, *closing_cols, "bal_pr"
    )


def cumulative_flow(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return net lending since the base month, gross of write-offs, split into drawn and repaid."""
    return _select_movement_columns(
        spark, book_dir, "wof_to_date", "bal_y", "bal_y_dd", "bal_y_rd"
    )


def coverage_ratio(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the opening and closing coverage ratios, and the rounded ratio applied to flows."""
    return _select_movement_columns(spark, book_dir, "cover_op", "cover_cl", "cover")


def migration_timing(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the direction of balance and category changes, and whether flows precede the transfer."""
    return _select_movement_columns(
        spark, book_dir, "incr_decr", "ctgy_dir", "pre_post", "pre_stage"
    )


def term_flows(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return drawdowns, final repayments and partial repayments for term loans."""
    return _select_movement_columns(
        spark, book_dir, "gca_m_dd_t", "gca_m_rd_t_f", "gca_m_rd_t"
    )


def revolving_flows(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return drawdowns and repayments for revolving loans, netted since the base month."""
    return _select_movement_columns(spark, book_dir, "gca_m_dd_r", "gca_m_rd_r")


def write_offs_and_other(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the change in effective-interest adjustments, and write-offs against GCA and ECL."""
    return _select_movement_columns(
        spark, book_dir, "gca_m_oth", "gca_m_wof", "ecl_m_wof"
    )


def gca_transfers(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the carrying amount transferred out of and into categories on migration."""
    return _select_movement_columns(spark, book_dir, "gca_m_tfr_o", "gca_m_tfr_i")


def ecl_flows(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the allowance raised or released by each drawdown and repayment."""
    return _select_movement_columns(
        spark, book_dir, *(f"ecl_m_{flow_type}" for flow_type in FLOW_TYPES)
    )


def ecl_methodology_change(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the part of the closing allowance attributable to a methodology change."""
    return _select_movement_columns(spark, book_dir, "ctgy_cl", "ecl_m_prm")


def ecl_remeasurement(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the residual allowance change, on migration or within a category."""
    return _select_movement_columns(spark, book_dir, "ecl_m_rem_mig", "ecl_m_rem")


def ecl_transfers(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the allowance transferred out of and into categories on migration."""
    return _select_movement_columns(spark, book_dir, "ecl_m_tfr_o", "ecl_m_tfr_i")


def reconciliation_check(spark: SparkSession, book_dir: str) -> DataFrame:
    """Check that opening plus movements equals closing, and report any difference."""
    return _select_movement_columns(spark, book_dir, "gca_ch", "ecl_ch", "reconciled")


def monthly_write_offs(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return each snapshot's monthly write-off, converting year-to-date amounts where needed."""
    units = read_source(spark, book_dir, "reporting_units")
    snapshots = with_monthly_write_offs(read_book(spark, book_dir), units)
    return project_columns(
        snapshots, *ACCOUNT_KEY, "date", "is_ytd", "wof AS wof_reported", "wof_month"
    )


def _select_movement_columns(
    spark: SparkSession, book_dir: str, *columns: str
) -> DataFrame:
    book, period = read_book_and_period(spark, book_dir)
    movements = with_movements(build_dense_panel(book, period))
    return project_columns(movements, "account", "date", *columns)
