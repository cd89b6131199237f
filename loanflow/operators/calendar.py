"""Reporting period and monthly calendar helpers for a loan book."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanflow.functions.months import SNAPSHOT_MONTH, first_day
from loanflow.operators.frames import (
    derive_columns,
    project_columns,
    summarize,
    observe_metrics,
)


class Period(NamedTuple):
    """An inclusive range of month ids. Cumulative flows start from the first month's balances."""

    first: int
    last: int

    def condition(self) -> str:
        """Return a SQL filter for snapshots in the period, in a form that allows data skipping."""
        (first_year, first_mth), (last_year, last_mth) = (
            divmod(month, 12) for month in self
        )
        lower_bound = (
            f"year > {first_year} OR year = {first_year} AND mth >= {first_mth + 1}"
        )
        upper_bound = (
            f"year < {last_year} OR year = {last_year} AND mth <= {last_mth + 1}"
        )
        return f"(({lower_bound}) AND ({upper_bound}))"

    def years(self) -> range:
        """Return the calendar years that overlap the period."""
        return range(self.first // 12, self.last // 12 + 1)


EMPTY_PERIOD = Period(first=0, last=-1)


def compute_period(rows: DataFrame, month: str = SNAPSHOT_MONTH) -> Period:
    """Return the earliest and latest `month` of the rows, or `EMPTY_PERIOD` if there are none."""
    return Period(*summarize(rows, [], **period_bound_exprs(month)).first())


def period_bound_exprs(month: str) -> dict[str, str]:
    """Return aggregate expressions for the first and last `month`, ignoring nulls."""
    return {
        "first": f"coalesce(min({month}), {EMPTY_PERIOD.first})",
        "last": f"coalesce(max({month}), {EMPTY_PERIOD.last})",
    }


def write_and_observe_period(
    rows: DataFrame,
    write: Callable[[DataFrame], DataFrame],
    month: str = SNAPSHOT_MONTH,
) -> tuple[DataFrame, Period]:
    """Call `write` on the rows and return its result with the period observed during the write."""
    observed, observation = observe_metrics(rows, **period_bound_exprs(month))
    return write(observed), Period(**observation.get)


def with_month(snapshots: DataFrame) -> DataFrame:
    """Add the `month_id` and first day (`date`) of each snapshot's month."""
    return derive_columns(
        snapshots, month_id=SNAPSHOT_MONTH, date="make_date(year, mth, 1)"
    )


def filter_to_period(book: DataFrame, period: Period) -> DataFrame:
    """Return the snapshots that fall within the period."""
    return book.filter(period.condition())


def forward_fill_months(
    monthly: DataFrame, keys: Sequence[str], last: int | str
) -> DataFrame:
    """Forward-fill missing months for each key, extending its final row through `last`.

    `monthly` must have at most one row per key and `month_id`. `as_of` is each row's source month.
    """
    next_as_of = f"lead(as_of) OVER (PARTITION BY {', '.join(keys)} ORDER BY as_of)"
    rows = derive_columns(
        monthly.withColumnRenamed("month_id", "as_of"), following=next_as_of
    )
    months_expr = f"explode(sequence(as_of, coalesce(following - 1, {last})))"
    return derive_columns(rows, month_id=months_expr).drop("following")


def build_month_calendar(book: DataFrame, period: Period) -> DataFrame:
    """Return every month in the period with its reported account count, including empty months."""
    months = project_columns(
        book.sparkSession.range(period.first, period.last + 1), month_id="int(id)"
    )
    account_counts = summarize(with_month(book), ["month_id"], accounts="count(*)")
    return project_columns(
        months.join(account_counts, "month_id", "left"),
        date=first_day(),
        month_end=f"last_day({first_day()})",
        month_no=f"month_id - {period.first} + 1",
        is_base=f"month_id = {period.first}",
        accounts_reported="coalesce(accounts, 0)",
    )
