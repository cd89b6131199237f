"""Close a book month by month, appending to the ledger from carried-forward account state.

A run writes its entries to `ledger/after=<previous closed month, or 0>` and then each account's
state to `state/closed=<its last month>`, both by month id. Writing the state commits the close. If
a run fails before that, readers ignore the entries, and the next run overwrites them.

Closed months are never reopened, so a missing loan type is filled from earlier months only.
"""

from pyspark.sql import DataFrame, SparkSession

from loanflow.functions.months import SNAPSHOT_MONTH, month_id, format_month, year_of
from loanflow.operators.calendar import Period, filter_to_period
from loanflow.operators.frames import derive_columns, project_columns
from loanflow.operators.ledger import build_ledger_entries
from loanflow.operators.movements import with_movements
from loanflow.operators.panel import (
    BALANCES,
    POSITION_COLUMNS,
    build_active_panel,
    build_reported_panel,
)
from loanflow.operators.sizing import sized_for
from loanflow.schemas import (
    ACCOUNT_KEY,
    FLOW_AMOUNT_TYPE,
    LEDGER_SCHEMA,
    MONEY_TYPE,
    SNAPSHOT_SCHEMA,
    Schema,
)
from loanflow.sources.incremental import PartedTable

STATE_SCHEMA: Schema = {
    "cust": "bigint",
    "unit": "bigint",
    "first_type": "string",
    "ctgy_cl": "int",
    "gca": MONEY_TYPE,
    "bal": MONEY_TYPE,
    "ecl": MONEY_TYPE,
    "bal_pr": MONEY_TYPE,
    "wof_to_date": FLOW_AMOUNT_TYPE,
}


class OutOfOrderCloseError(ValueError):
    """Raised when a month cannot be closed because the previous month is still open."""


class MonthlyClose:
    """Maintains the incremental ledger and account state under one output directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.runs = PartedTable(
            spark, f"{output_dir}/ledger", LEDGER_SCHEMA, "after", ["year", "month"]
        )
        self.states = PartedTable(spark, f"{output_dir}/state", STATE_SCHEMA, "closed")

    def last_closed(self) -> int | None:
        """Return the id of the latest closed month, or None if no month is closed."""
        return max(self.states.finished(), default=None)

    def ledger(self) -> DataFrame:
        """Read the ledger entries of all closed months."""
        return self.runs.read(self.runs.finished(before=self.last_closed() or 0))

    def close_month(self, book: DataFrame, year: int, month: int) -> None:
        """Close one month from its accepted snapshots."""
        self.close_months(book, Period(month_id(year, month), month_id(year, month)))

    def close_months(self, book: DataFrame, period: Period) -> None:
        """Close the open months of `period` in one run, processing only their snapshots."""
        last_closed = self.last_closed()
        if last_closed is None:
            in_order = book.filter(f"{SNAPSHOT_MONTH} < {period.first}").isEmpty()
        else:
            in_order = period.first <= last_closed + 1
        if not in_order:
            raise OutOfOrderCloseError(
                f"close {format_month(period.first - 1)} before {format_month(period.first)}"
            )
        open_period = (
            period if last_closed is None else Period(last_closed + 1, period.last)
        )
        if open_period.first > open_period.last:
            return
        snapshots = project_columns(
            filter_to_period(book, open_period), *SNAPSHOT_SCHEMA
        )
        if last_closed is not None:
            history = _state_to_snapshots(self.states.read([last_closed]), last_closed)
            snapshots = snapshots.unionByName(history, allowMissingColumns=True)
        with sized_for(book.sparkSession, snapshots.count()):
            self._run(
                snapshots,
                open_period,
                base=period.first if last_closed is None else last_closed - 1,
            )

    def _run(self, snapshots: DataFrame, period: Period, base: int) -> None:
        """Write the period's entries, rebalanced by month to avoid a sort, and then the state."""
        panel = build_active_panel(
            snapshots, Period(base, period.last), look_ahead=False
        )
        positions = project_columns(
            panel.filter(f"month_id >= {period.first}"), *POSITION_COLUMNS
        )
        positions = positions.hint("rebalance", "month_id")
        self.runs.write(
            self.last_closed() or 0, build_ledger_entries(with_movements(positions))
        )
        state = derive_columns(
            build_reported_panel(snapshots, look_ahead=False).filter(
                "month_after IS NULL"
            ),
            bal_pr=f"if(first_month = {base}, first_bal, 0)",
            **{
                column: f"if(month_id = {period.last}, {column}, 0)"
                for column in BALANCES
            },
        )
        self.states.write(period.last, state)


def _state_to_snapshots(state: DataFrame, last_closed: int) -> DataFrame:
    """Convert each account's state into at most two synthetic snapshots.

    They have the same effect on later months as the account's full history. The first represents
    the base month, with the base balance and cumulative write-offs. The second is the position in
    the last closed month, with stage and POCI codes that map to its category.
    """
    base_snapshots = project_columns(
        state.filter("bal_pr <> 0 OR wof_to_date <> 0"),
        *ACCOUNT_KEY,
        month_id=f"{last_closed - 1}",
        bal="bal_pr",
        wof="wof_to_date",
    )
    closing_snapshots = project_columns(
        state,
        *ACCOUNT_KEY,
        *BALANCES,
        month_id=f"{last_closed}",
        type="first_type",
        stage="CASE ctgy_cl WHEN 4 THEN 1 WHEN 5 THEN 3 ELSE ctgy_cl END",
        poci="if(ctgy_cl IN (4, 5), 'Y', 'N')",
    )
    snapshots = base_snapshots.unionByName(closing_snapshots, allowMissingColumns=True)
    return derive_columns(snapshots, year=year_of(), mth="month_id % 12 + 1").drop(
        "month_id"
    )
