"""Cost of risk, top ECL movers, allowance backtesting and gross versus net revolving flows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.functions.amounts import coalesce_zero, safe_divide, total
from loanflow.functions.windows import next_months_window
from loanflow.operators.calendar import Period
from loanflow.operators.frames import derive_columns, project_columns, summarize
from loanflow.operators.movements import FLOW_TYPES, with_movements
from loanflow.operators.ordering import top_n_per_group
from loanflow.operators.panel import (
    POSITION_COLUMNS,
    build_active_panel,
    aggregate_monthly_totals,
    build_reported_panel,
)
from loanflow.operators.write_offs import with_monthly_write_offs
from loanflow.schemas import ENTRY_AMOUNT_TYPE, FLOW_AMOUNT_TYPE

# Drivers of allowance changes. On a tie, the first one listed is the main driver.
ECL_CHANGE_DRIVERS = {
    "flows": " + ".join(f"coalesce(ecl_m_{flow_type}, 0)" for flow_type in FLOW_TYPES),
    "write_off": "ecl_m_wof",
    "methodology": "ecl_m_prm",
    "migration": "ecl_m_rem_mig",
    "remeasurement": "ecl_m_rem",
}


def cost_of_risk(book: DataFrame, period: Period) -> DataFrame:
    """Compute each unit's monthly impairment charge and its trailing 12-month ratio to mean exposure."""
    amount_exprs = {"charge": total("ecl_op - ecl_cl + wof_cl"), "gca": total("gca_cl")}
    monthly_totals = summarize(
        aggregate_monthly_totals(
            build_active_panel(book, period), period, **amount_exprs
        ),
        ["unit", "ccy", "month_id", "date"],
        **{name: total(name) for name in amount_exprs},
    )
    trailing_window = (
        "OVER (PARTITION BY unit, ccy ORDER BY month_id RANGE 11 PRECEDING)"
    )
    monthly_totals = derive_columns(
        monthly_totals,
        months=f"CAST(count(*) {trailing_window} AS int)",
        charge_12m=f"sum(charge) {trailing_window}",
        gca_12m=f"sum(gca) {trailing_window}",
    )
    annual_rate_expr = safe_divide("12 * charge_12m", "gca_12m")
    return project_columns(
        monthly_totals,
        *("unit", "ccy", "date", "charge", "gca", "months", "charge_12m"),
        cost_of_risk=f"if(months = 12 AND gca_12m > 0, {annual_rate_expr}, NULL)",
    )


def top_ecl_movers(book: DataFrame, period: Period, top_n: int = 10) -> DataFrame:
    """Return the largest absolute allowance changes per month and currency, with their main drivers."""
    changed_rows = build_active_panel(book, period).filter("ecl_cl <> ecl_op")
    ecl_changes = project_columns(
        changed_rows,
        *POSITION_COLUMNS,
        "ccy",
        ecl_change=f"CAST(ecl_cl - ecl_op AS {FLOW_AMOUNT_TYPE})",
    )
    top_movers = top_n_per_group(
        ecl_changes, ["date", "ccy"], [F.abs("ecl_change").desc(), "account"], top_n
    )
    top_movers = derive_columns(
        with_movements(top_movers),
        cust="account",
        **{
            driver: coalesce_zero(amount_expr, ENTRY_AMOUNT_TYPE)
            for driver, amount_expr in ECL_CHANGE_DRIVERS.items()
        },
    )
    driver_structs = ", ".join(
        f"struct(abs({driver}) AS size, {-index} AS priority, '{driver}' AS name, {driver} AS amount)"
        for index, driver in enumerate(ECL_CHANGE_DRIVERS)
    )
    return project_columns(
        derive_columns(top_movers, main=f"greatest({driver_structs})"),
        *("date", "ccy", "place", "cust", "ecl_change"),
        driver="main.name",
        driver_amount="main.amount",
    )


def allowance_backtest(book: DataFrame, period: Period, units: DataFrame) -> DataFrame:
    """Compare each month-end allowance with the write-offs over the next 12 months."""
    panel = build_reported_panel(with_monthly_write_offs(book, units))
    panel = derive_columns(panel, loss=f"sum(wof_month) {next_months_window(12)}")
    backtest_totals = summarize(
        panel.filter(f"bal > 0 AND month_id + 12 <= {period.last}"),
        ["date", "ccy", "ctgy_cl"],
        accounts="count(*)",
        accounts_with_loss="count_if(loss > 0)",
        allowance=total("-ecl"),
        written_off=total("loss"),
    )
    utilization_expr = (
        f"if(allowance > 0, {safe_divide('written_off', 'allowance')}, NULL)"
    )
    return derive_columns(backtest_totals, used_share=utilization_expr)


def revolver_gross_versus_net(book: DataFrame, period: Period) -> DataFrame:
    """Compare revolving loans' gross monthly drawdowns and repayments with booked net amounts, by year."""
    amount_exprs = {
        "gross_drawn": total("net", "net > 0"),
        "gross_repaid": total("net", "net < 0"),
        "booked_drawn": total("gca_m_dd_r"),
        "booked_repaid": total("gca_m_rd_r"),
    }
    monthly_totals = aggregate_monthly_totals(
        with_movements(build_active_panel(book, period)), period, **amount_exprs
    )
    return summarize(
        derive_columns(monthly_totals.filter("type = 'rvlv'"), year="year(date)"),
        ["year", "unit", "ccy"],
        **{name: total(name) for name in amount_exprs},
    )
