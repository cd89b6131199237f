"""Financial and regulatory reports derived from the ledger."""

from pyspark.sql import DataFrame, SparkSession

from loanflow.queries.inputs import read_book_and_period, read_book
from loanflow.reports import currency, disclosures, networks
from loanflow.sources.tables import read_source


def category_roll_forward(spark: SparkSession, book_dir: str) -> DataFrame:
    """Build the monthly roll-forward by currency, category and movement."""
    book, period = read_book_and_period(spark, book_dir)
    return disclosures.build_roll_forward(book, period)


def annual_disclosure_note(spark: SparkSession, book_dir: str) -> DataFrame:
    """Build the annual IFRS 9 disclosure note, with categories pivoted into columns."""
    book, period = read_book_and_period(spark, book_dir)
    return disclosures.build_annual_note(book, period)


def month_end_rates(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the closing exchange rate for each currency and month."""
    return currency.month_end_rates(read_source(spark, book_dir, "fx_rates"))


def euro_roll_forward(spark: SparkSession, book_dir: str) -> DataFrame:
    """Convert the monthly roll-forward to euros, with the FX effect as a separate movement."""
    rates = month_end_rates(spark, book_dir)
    return currency.convert_to_euros(category_roll_forward(spark, book_dir), rates)


def closing_position_cube(spark: SparkSession, book_dir: str) -> DataFrame:
    """Aggregate month-end positions with all subtotals by unit, loan type and category."""
    return disclosures.closing_position_cube(read_book(spark, book_dir))


def stage_change_since_year_start(spark: SparkSession, book_dir: str) -> DataFrame:
    """Compute each account's category change since the start of the financial year."""
    book, period = read_book_and_period(spark, book_dir)
    return disclosures.compute_stage_changes(book, period)


def regulatory_allowance_return(spark: SparkSession, book_dir: str) -> DataFrame:
    """Report year-to-date movements in loss allowances by stage and counterparty sector."""
    accounts = read_source(spark, book_dir, "loan_accounts")
    book, period = read_book_and_period(spark, book_dir)
    return disclosures.build_allowance_return(book, period, accounts)


def account_count_roll_forward(spark: SparkSession, book_dir: str) -> DataFrame:
    """Build the roll-forward of active account counts by unit and month."""
    book, period = read_book_and_period(spark, book_dir)
    return disclosures.compute_account_counts(book, period)


def unit_consolidation(spark: SparkSession, book_dir: str) -> DataFrame:
    """Build the consolidated roll-forward of each unit and all of its descendants."""
    units = read_source(spark, book_dir, "reporting_units")
    book, period = read_book_and_period(spark, book_dir)
    return networks.consolidate_units(book, period, units)
