"""Credit-risk analyses of the loan book."""

from pyspark.sql import DataFrame, SparkSession

from loanflow.operators.validation import get_latest_accepted_snapshots
from loanflow.queries.inputs import read_book_and_period, read_book, read_snapshots
from loanflow.reports import (
    concentration,
    estimates,
    losses,
    migration,
    networks,
    performance,
)
from loanflow.sources.tables import read_source, store
from loanflow.sources.workspace import new_run_path


def cost_of_risk(spark: SparkSession, book_dir: str) -> DataFrame:
    """Compute each unit's monthly impairment charge and trailing twelve-month cost of risk."""
    book, period = read_book_and_period(spark, book_dir)
    return performance.cost_of_risk(book, period)


def top_ecl_movers(spark: SparkSession, book_dir: str) -> DataFrame:
    """Find the ten largest allowance changes per month and currency, with their main drivers."""
    book, period = read_book_and_period(spark, book_dir)
    return performance.top_ecl_movers(book, period)


def allowance_backtest(spark: SparkSession, book_dir: str) -> DataFrame:
    """Backtest month-end allowances against write-offs over the following twelve months."""
    units = read_source(spark, book_dir, "reporting_units")
    book, period = read_book_and_period(spark, book_dir)
    return performance.allowance_backtest(book, period, units)


def borrower_concentration(spark: SparkSession, book_dir: str) -> DataFrame:
    """Compute the borrower concentration of each month's carrying amount."""
    accounts = read_source(spark, book_dir, "loan_accounts")
    row_count = read_snapshots(spark, book_dir).count()
    return concentration.borrower_concentration(
        read_book(spark, book_dir), accounts, row_count
    )


def revolver_gross_versus_net(spark: SparkSession, book_dir: str) -> DataFrame:
    """Compare gross drawdowns and repayments of revolving loans with their net movements."""
    book, period = read_book_and_period(spark, book_dir)
    return performance.revolver_gross_versus_net(book, period)


def migration_matrix(spark: SparkSession, book_dir: str) -> DataFrame:
    """Build the monthly category migration matrix, by account count and amount transferred."""
    book, period = read_book_and_period(spark, book_dir)
    return migration.migration_matrix(book, period)


def account_history(
    spark: SparkSession, book_dir: str, output_dir: str = ""
) -> DataFrame:
    """Build and store the validity periods of each account's category, loan type and currency."""
    output_dir = output_dir or new_run_path(spark, "account-history")
    book, period = read_book_and_period(spark, book_dir)
    history = migration.account_history(book, period)
    return store(history, f"{output_dir}/account_history")


def cure_and_relapse(spark: SparkSession, book_dir: str) -> DataFrame:
    """Find loans that cured from impairment and flag those that relapsed within a year."""
    book, period = read_book_and_period(spark, book_dir)
    return migration.find_cures(book, period)


def vintage_impairment_curves(spark: SparkSession, book_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort that has become credit-impaired, by age."""
    book, period = read_book_and_period(spark, book_dir)
    return migration.compute_vintage_curves(book, period)


def impairment_term_structure(spark: SparkSession, book_dir: str) -> DataFrame:
    """Compute impairment and repayment probabilities over horizons of 1 to 60 months."""
    book, period = read_book_and_period(spark, book_dir)
    return migration.impairment_term_structure(book, period)


def workout_losses(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return each credit impairment episode with its outcome and the share written off."""
    units = read_source(spark, book_dir, "reporting_units")
    return losses.compute_workout_losses(*read_book_and_period(spark, book_dir), units)


def allowance_recalculation(spark: SparkSession, book_dir: str) -> DataFrame:
    """Compare each active loan's booked allowance with its expected loss from the book's history."""
    units = read_source(spark, book_dir, "reporting_units")
    accounts = read_source(spark, book_dir, "loan_accounts")
    return losses.compute_expected_losses(
        *read_book_and_period(spark, book_dir), units, accounts
    )


def refinancing_chains(spark: SparkSession, book_dir: str) -> DataFrame:
    """Trace each loan back through its refinancings to the original loan."""
    return networks.trace_refinancing_chains(
        read_source(spark, book_dir, "loan_accounts")
    )


def connected_borrowers(spark: SparkSession, book_dir: str) -> DataFrame:
    """Find groups of borrowers linked by guarantees, and their loans that need a staging review."""
    accounts = read_source(spark, book_dir, "loan_accounts")
    latest_snapshots = get_latest_accepted_snapshots(read_snapshots(spark, book_dir))
    return networks.find_connected_borrowers(latest_snapshots, accounts)


def approx_active_accounts(
    spark: SparkSession, book_dir: str, output_dir: str = ""
) -> DataFrame:
    """Estimate distinct loans with a balance over twelve months, using stored monthly sketches."""
    output_dir = output_dir or new_run_path(spark, "loan-sketches")
    sketches = estimates.build_loan_sketches(read_snapshots(spark, book_dir))
    return estimates.estimate_trailing_distinct_loans(
        store(sketches, f"{output_dir}/loan_sketches")
    )


def approx_coverage_quantiles(spark: SparkSession, book_dir: str) -> DataFrame:
    """Compute approximate percentiles of allowance coverage by month and stage."""
    return estimates.estimate_coverage_quantiles(read_book(spark, book_dir))
