"""Normalize write-offs to monthly amounts, whether a unit reports them monthly or year to date."""

from pyspark.sql import DataFrame

from loanflow.functions.amounts import coalesce_zero
from loanflow.functions.windows import PRECEDING_WINDOW
from loanflow.operators.calendar import with_month
from loanflow.operators.frames import derive_columns, null_safe_join, project_columns
from loanflow.schemas import FLOW_AMOUNT_TYPE


def with_monthly_write_offs(book: DataFrame, units: DataFrame) -> DataFrame:
    """Add `is_ytd` and `wof_month`, the write-off amount for each snapshot's month.

    For units that report year to date, this is the difference from the account's previous non-null
    value in the same calendar year, even if there are gaps between the months.
    """
    ytd_units = project_columns(
        units.filter("wof_basis = 'ytd'"), "unit", is_ytd="true"
    )
    df = derive_columns(
        null_safe_join(with_month(book), ytd_units, ["unit"], "left"),
        is_ytd="is_ytd IS NOT NULL",
        last_figure=f"last(wof, true) {PRECEDING_WINDOW}",
        last_figure_year=f"max(if(wof IS NULL, NULL, year)) {PRECEDING_WINDOW}",
    )
    previous_ytd = "if(is_ytd AND last_figure_year = year, last_figure, 0)"
    monthly = derive_columns(
        df, wof_month=coalesce_zero(f"wof - {previous_ytd}", FLOW_AMOUNT_TYPE)
    )
    return monthly.drop("last_figure", "last_figure_year")


def convert_write_offs_to_monthly(book: DataFrame, units: DataFrame) -> DataFrame:
    """Return the book with `wof` converted to the monthly amounts that the ledger expects."""
    return project_columns(
        derive_columns(with_monthly_write_offs(book, units), wof="wof_month"),
        *book.columns,
    )
