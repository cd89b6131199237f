"""IFRS 9 disclosures and supervisory tables derived from the ledger."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import grouping_id

from loanflow.functions.amounts import safe_divide, total
from loanflow.functions.codes import CATEGORIES, normalize_sector, normalize_code
from loanflow.functions.months import first_day, to_month_id, year_of
from loanflow.operators.calendar import Period, forward_fill_months
from loanflow.operators.frames import derive_columns, project_columns, summarize
from loanflow.operators.ledger import build_ledger
from loanflow.operators.panel import (
    build_active_panel,
    build_dense_panel,
    aggregate_monthly_totals,
    build_reported_panel,
)
from loanflow.schemas import ENTRY_TOTAL_TYPE

ROLL_FORWARD_KEY = ("ccy", "date", "bal_type", "ctgy", "m_type")

IS_TRANSFER = "startswith(m_type, 'tfr.')"

# Ledger entry filters for the line items that reconcile the opening balance to the closing balance.
NOTE_LINES = {
    "opening": "m_type = 'op' AND month_id = year_start",
    "drawdowns": "m_type IN ('m.dd.r', 'm.dd.t')",
    "repayments": "m_type IN ('m.rd.r', 'm.rd.t', 'm.rd.t.f')",
    "transfers": IS_TRANSFER,
    "write_offs": "m_type = 'm.wof'",
    "methodology": "m_type = 'm.prm'",
    "remeasurement": "m_type IN ('m.rem', 'm.rem.mig')",
    "other": "m_type = 'm.oth'",
}
RETURN_LINES = {
    "opening": NOTE_LINES["opening"],
    "origination": NOTE_LINES["drawdowns"],
    "derecognition": "m_type = 'm.rd.t.f'",
    "repayments": "m_type IN ('m.rd.r', 'm.rd.t')",
    "stage_transfers": IS_TRANSFER,
    "credit_risk_changes": NOTE_LINES["remeasurement"],
    "methodology": NOTE_LINES["methodology"],
    "write_offs": NOTE_LINES["write_offs"],
}


def build_roll_forward(
    book: DataFrame, period: Period, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Sum the ledger by currency, month, balance type, category, movement type and `extra_keys`."""
    ledger = build_ledger(book, period, carry=["ccy", *extra_keys])
    amount_expr = total("tran_ccy", kind=ENTRY_TOTAL_TYPE)
    return summarize(
        ledger, [*extra_keys, *ROLL_FORWARD_KEY], amount=amount_expr, entries="count(*)"
    )


def build_annual_note(book: DataFrame, period: Period) -> DataFrame:
    """Build the annual note: ten line items from opening to closing, pivoted by category.

    The base month only supplies the first opening balance. Any unreconciled residual is reported
    as 'unexplained' rather than absorbed into another line item.
    """
    note_key = ["year", "ccy", "bal_type"]
    line_filters = {**NOTE_LINES, "closing": "m_type = 'cl' AND month_id = year_end"}
    totals = _with_year_bounds(build_roll_forward(book, period), period)
    category_totals = derive_columns(
        summarize(totals, [*note_key, "ctgy"], **_sums(line_filters)),
        unexplained=f"closing - ({' + '.join(NOTE_LINES)})",
    )
    line_items = category_totals.unpivot(
        [*note_key, "ctgy"], [*line_filters, "unexplained"], "line_item", "amount"
    )
    category_filters = {
        **{f"ctgy_{ctgy}": f"ctgy = {ctgy}" for ctgy in CATEGORIES},
        "total": "true",
    }
    return summarize(line_items, [*note_key, "line_item"], **_sums(category_filters))


def build_allowance_return(
    book: DataFrame, period: Period, accounts: DataFrame
) -> DataFrame:
    """Compute year-to-date loss allowance movements by month, currency, stage and sector.

    Both POCI categories map to stage 'poci'. Currencies and sectors are normalized for case and
    padding. Amounts follow the ledger's sign convention, so allowances are negative.
    `other_adjustments` holds the ledger's unreconciled residual, and `redenomination` the allowance
    of loans that changed currency. Each group is forward-filled to the end of the year.
    """
    sector_lookup = project_columns(accounts, "cust", "sector")
    loans = derive_columns(
        book.join(sector_lookup, "cust", "left"), sector=normalize_sector()
    )
    totals = build_roll_forward(loans, period, ["sector", "ccy_op"]).filter(
        "bal_type = 'ecl'"
    )
    entries = derive_columns(
        _with_redenominations(_with_year_bounds(totals, period)),
        stage="if(ctgy > 3, 'poci', concat('stage_', ctgy))",
    )
    group_key = ["year", "ccy", "stage", "sector"]
    residual_expr = "if(m_type = 'cl', amount, -amount)"
    ytd_measures = {
        **_sums(RETURN_LINES),
        "other_adjustments": total(residual_expr, "m_type <> 'ccy'", ENTRY_TOTAL_TYPE),
        "redenomination": total("amount", "m_type = 'ccy'", ENTRY_TOTAL_TYPE),
    }
    closing_expr = total("amount", "m_type = 'cl'", ENTRY_TOTAL_TYPE)
    monthly_totals = summarize(
        entries,
        [*group_key, "month_id", "year_end"],
        **ytd_measures,
        closing=closing_expr,
    )
    ytd_window = f"OVER (PARTITION BY {', '.join(group_key)} ORDER BY month_id)"
    monthly_totals = derive_columns(
        monthly_totals, **{name: f"sum({name}) {ytd_window}" for name in ytd_measures}
    )
    monthly_totals = derive_columns(
        forward_fill_months(monthly_totals, group_key, "year_end"),
        date=first_day(),
        closing="if(month_id = as_of, closing, 0)",
    )
    return project_columns(
        monthly_totals, "date", "ccy", "stage", "sector", *ytd_measures, "closing"
    )


def closing_position_cube(book: DataFrame) -> DataFrame:
    """Build a cube of month-end positions per currency over unit, loan type and category.

    `total_level` is the grouping ID, which distinguishes subtotals from real nulls. It adds 4, 2
    and 1 when unit, loan type and category respectively are rolled up.
    """
    group_cols = ["date", "ccy"]
    cube_cols = ["unit", "type", "ctgy_cl"]
    # Pre-aggregate at the finest grain to avoid expanding every snapshot into eight grouping sets.
    amount_exprs = {name: total(name) for name in ("gca", "ecl")}
    base_totals = summarize(
        build_reported_panel(book),
        group_cols + cube_cols,
        accounts="count(*)",
        **amount_exprs,
    )
    grouping_sets = [
        [*group_cols, *subset]
        for size in range(4)
        for subset in combinations(cube_cols, size)
    ]
    cube = base_totals.groupingSets(grouping_sets, *group_cols, *cube_cols).agg(
        grouping_id().cast("int").alias("total_level"),
        *(F.sum(measure).alias(measure) for measure in ("accounts", *amount_exprs)),
    )
    return project_columns(
        cube,
        *group_cols,
        "total_level",
        *cube_cols,
        "accounts",
        *amount_exprs,
        coverage=safe_divide("-ecl", "gca"),
    )


def compute_stage_changes(book: DataFrame, period: Period) -> DataFrame:
    """Compare each account's closing category with its category at the start of the financial year."""
    ytd_window = f"OVER (PARTITION BY cust, unit, {year_of()} ORDER BY month_id)"
    panel = derive_columns(
        build_dense_panel(book, period).filter("NOT is_base"),
        ctgy_start=f"first(ctgy_op) {ytd_window}",
        changes=f"CAST(count_if(ctgy_cl <> ctgy_op) {ytd_window} AS int)",
    )
    indicator_expr = """
        CASE
            WHEN ctgy_cl > ctgy_start THEN 'deteriorated'
            WHEN ctgy_cl < ctgy_start THEN 'improved'
            WHEN changes > 0 THEN 'round_trip'
            ELSE 'unchanged'
        END"""
    return project_columns(
        panel,
        "account",
        "date",
        "ctgy_start",
        "ctgy_cl",
        "changes",
        indicator=indicator_expr,
    )


def compute_account_counts(book: DataFrame, period: Period) -> DataFrame:
    """Reconcile the opening and closing counts of accounts with a balance, per unit and month."""
    panel = derive_columns(
        build_active_panel(book, period),
        was="gca_op <> 0 OR bal_op <> 0",
        now="gca_cl <> 0 OR bal_cl <> 0",
    )
    panel = derive_columns(
        panel, since="min(if(now, month_id, NULL)) OVER (PARTITION BY cust, unit)"
    )
    count_exprs = {
        "opening": "count_if(was)",
        "first_time": "count_if(month_id = since)",
        "returned": "count_if(now AND NOT was AND month_id > since)",
        "unreported": "count_if(was AND NOT observed)",
        "written_off": "count_if(was AND NOT now AND wof_cl <> 0)",
        "repaid": "count_if(was AND NOT now AND observed AND wof_cl = 0)",
        "closing": "count_if(now)",
    }
    sum_exprs = {name: total(name, kind="bigint") for name in count_exprs}
    return summarize(
        aggregate_monthly_totals(panel, period, **count_exprs),
        ["unit", "date"],
        **sum_exprs,
    )


def _with_year_bounds(totals: DataFrame, period: Period) -> DataFrame:
    """Keep totals after the base month, adding the first and last reporting month of each `year`."""
    totals_with_bounds = derive_columns(
        totals,
        month_id=to_month_id("date"),
        year="year(date)",
        year_start=f"greatest(year(date) * 12, {period.first + 1})",
        year_end=f"least(year(date) * 12 + 11, {period.last})",
    )
    return totals_with_bounds.filter(f"month_id > {period.first}")


def _with_redenominations(totals: DataFrame) -> DataFrame:
    """Normalize currencies and add two offsetting 'ccy' legs for openings that changed currency.

    The first opening balance of a year needs no legs, since the allowance return starts from it.
    """
    totals = derive_columns(
        totals, ccy=normalize_code("ccy"), ccy_op=normalize_code("ccy_op")
    )
    is_redenominated = "m_type = 'op' AND month_id > year_start AND NOT ccy <=> ccy_op"
    return derive_columns(
        derive_columns(
            totals,
            leg=f"explode(if({is_redenominated}, array('own', 'out', 'in'), array('own')))",
        ),
        m_type="if(leg = 'own', m_type, 'ccy')",
        ccy="if(leg = 'out', ccy_op, ccy)",
        amount="if(leg = 'out', -amount, amount)",
    )


def _sums(filters: dict[str, str]) -> dict[str, str]:
    return {
        name: total("amount", condition, ENTRY_TOTAL_TYPE)
        for name, condition in filters.items()
    }
