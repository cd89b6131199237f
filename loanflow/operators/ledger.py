"""Turn account-months into ledger entries, each booked to a disclosure category."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanflow.functions.months import year_of
from loanflow.operators.calendar import Period
from loanflow.operators.frames import derive_columns, project_columns
from loanflow.operators.movements import FLOW_TYPES, MOVEMENT_TYPES, with_movements
from loanflow.operators.panel import build_active_panel
from loanflow.schemas import LEDGER_SCHEMA


class Measure(NamedTuple):
    """One of the 24 amounts of an account-month that can become a ledger entry."""

    bal_type: str
    name: str

    @property
    def column(self) -> str:
        """The amount's column name in the output of `with_movements`."""
        return f"{self.bal_type}_{self.name}"

    @property
    def m_type(self) -> str:
        """The entry's movement type label. Transfer legs are labelled separately."""
        return self.name.replace("_", ".")


MEASURES = sorted(
    Measure(balance, name)
    for balance, kinds in MOVEMENT_TYPES.items()
    for name in ("op", "cl", *(f"m_{kind}" for kind in kinds))
)


def build_ledger(
    book: DataFrame, period: Period, carry: Sequence[str] = ()
) -> DataFrame:
    """Build the ledger from a book of accepted snapshots. `period` must cover all of them."""
    return build_ledger_entries(with_movements(build_active_panel(book, period)), carry)


def build_ledger_entries(movements: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Unpivot non-null, non-zero balances and movements into ledger entries, in `MEASURES` order.

    The opening balance and outgoing transfer leg are booked to the opening category, flows to
    `pre_stage`, and everything else to the closing category. Both legs of a transfer are
    labelled `tfr.<from>.<to>`. `carry` lists extra pass-through columns, such as `ccy` or `unit`.
    """
    account_months = derive_columns(
        movements,
        cust="account",
        year=year_of(),
        month="month_id % 12 + 1",
        transfer="if(migrated, concat('tfr.', ctgy_op, '.', ctgy_cl), NULL)",
    )
    amount_columns = ", ".join(measure.column for measure in MEASURES)
    entries = account_months.selectExpr(
        "*", f"posexplode(array({amount_columns})) AS (measure, tran_ccy)"
    )
    label_expr = _lookup_by_measure(measure.m_type for measure in MEASURES)
    entries = derive_columns(
        entries.filter("tran_ccy <> 0"),
        bal_type=_lookup_by_measure(measure.bal_type for measure in MEASURES),
        m_type=f"if({_measure_in('m_tfr_o', 'm_tfr_i')}, transfer, {label_expr})",
        ctgy=f"""
            CASE
                WHEN {_measure_in("op", "m_tfr_o")} THEN ctgy_op
                WHEN {_measure_in(*(f"m_{kind}" for kind in FLOW_TYPES))} THEN pre_stage
                ELSE ctgy_cl
            END""",
    )
    return project_columns(entries, *LEDGER_SCHEMA, *carry)


def _lookup_by_measure(values: Iterable[str]) -> str:
    return f"array{tuple(values)}[measure]"


def _measure_in(*names: str) -> str:
    return f"measure IN {tuple(index for index, measure in enumerate(MEASURES) if measure.name in names)}"
