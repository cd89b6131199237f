"""Data quality, completeness and timeliness checks for reporting unit submissions."""

from pyspark.sql import DataFrame

from loanflow.functions.amounts import safe_divide, total
from loanflow.functions.codes import LOAN_TYPES
from loanflow.functions.months import VALID_MONTH, first_day, is_on_time
from loanflow.operators.calendar import Period, forward_fill_months, with_month
from loanflow.operators.frames import (
    derive_columns,
    null_safe_join,
    project_columns,
    summarize,
)
from loanflow.operators.panel import build_reported_panel
from loanflow.operators.validation import get_accepted_snapshots
from loanflow.schemas import ACCOUNT_KEY
from loanflow.sources.workspace import stage

# Failure condition for each check on raw snapshots. A condition that evaluates to null passes.
QUALITY_CHECKS = {
    "no_account": "cust IS NULL",
    "bad_month": f"{VALID_MONTH} IS NOT TRUE",
    "bad_ccy": r"(ccy RLIKE r'\A[a-z]{3}\z') IS NOT TRUE",
    "bad_type": f"(type IN {LOAN_TYPES}) IS NOT TRUE",
    "null_balance": "gca IS NULL OR bal IS NULL OR ecl IS NULL",
    "bad_stage": "stage NOT IN (1, 2, 3)",
    "bad_poci": "poci NOT IN ('Y', 'N')",
    "positive_ecl": "ecl > 0",
    "ecl_above_balance": "bal > 0 AND -ecl > bal",
    "negative_wof": "wof < 0",
}

THIN_SUBMISSION_THRESHOLD = 0.1


def profile_data_quality(snapshots: DataFrame) -> DataFrame:
    """Count raw rows that violate the input format or sign conventions, per unit and check."""
    failure_exprs = {
        name: f"count_if({condition})" for name, condition in QUALITY_CHECKS.items()
    }
    unit_counts = summarize(snapshots, ["unit"], total_rows="count(*)", **failure_exprs)
    checks = unit_counts.unpivot(
        ["unit", "total_rows"], list(failure_exprs), "check_name", "failed_rows"
    )
    failure_rate = safe_divide("failed_rows", "total_rows")
    return project_columns(
        checks,
        "unit",
        "check_name",
        "total_rows",
        "failed_rows",
        failed_share=failure_rate,
    )


def compute_submission_status(book: DataFrame, period: Period) -> DataFrame:
    """Classify each unit's monthly submission as 'missing', 'thin' or 'ok'.

    An account is expected if it had a balance in the previous month. Missing accounts would be
    booked as repaid, so this check runs before a period close.
    """
    submission_counts = summarize(
        build_reported_panel(book),
        ["unit", "month_id"],
        accounts="count(*)",
        live="count_if(bal <> 0)",
        leaving="count_if(bal <> 0 AND NOT month_after <=> month_id + 1)",
    )
    unit_months = derive_columns(
        forward_fill_months(submission_counts, ["unit"], period.last),
        **{
            column: f"if(month_id = as_of, {column}, 0)"
            for column in ("accounts", "live", "leaving")
        },
    )
    unit_window = "OVER (PARTITION BY unit ORDER BY month_id)"
    unit_months = derive_columns(
        unit_months,
        date=first_day(),
        expected=f"lag(live, 1, 0) {unit_window}",
        vanished=f"lag(leaving, 1, 0) {unit_window}",
    )
    status = f"""
        CASE
            WHEN accounts = 0 AND expected > 0 THEN 'missing'
            WHEN vanished > {THIN_SUBMISSION_THRESHOLD} * expected THEN 'thin'
            ELSE 'ok'
        END"""
    return project_columns(
        unit_months, "unit", "date", "accounts", "expected", "vanished", status=status
    )


def reporting_gaps(book: DataFrame) -> DataFrame:
    """Find gaps in each account's monthly history, which are booked as a repayment and a drawdown."""
    return project_columns(
        build_reported_panel(book).filter("month_id - month_before > 1"),
        *ACCOUNT_KEY,
        gap_start=first_day("month_before + 1"),
        gap_end=first_day("month_id - 1"),
        months="month_id - month_before - 1",
        bal_before="bal_before",
        bal_after="bal",
    )


def unit_moves(book: DataFrame) -> DataFrame:
    """Find loans that end in one unit and start in another the next month (no group-level flow)."""
    boundary_exprs = {
        f"{amount}_{direction}": f"{agg_func}(coalesce({amount}, 0), month_id)"
        for direction, agg_func in (("out", "max_by"), ("in", "min_by"))
        for amount in ("gca", "ecl")
    }
    span_exprs = {"opened": "min(month_id)", "gone": "max(month_id) + 1"}
    account_spans = stage(
        summarize(with_month(book), ACCOUNT_KEY, **span_exprs, **boundary_exprs)
    )
    moves = null_safe_join(
        project_columns(
            account_spans,
            "cust",
            "gca_out",
            "ecl_out",
            from_unit="unit",
            month_id="gone",
        ),
        project_columns(
            account_spans, "cust", "gca_in", "ecl_in", to_unit="unit", month_id="opened"
        ),
        ["cust", "month_id"],
        "inner",
    )
    return project_columns(
        derive_columns(moves, date=first_day()),
        "cust",
        "from_unit",
        "to_unit",
        "date",
        *boundary_exprs,
    )


def reported_versus_final(snapshots: DataFrame) -> DataFrame:
    """Compare monthly totals as of the deadline with totals after late and conflicting rows."""
    reported = derive_columns(
        get_accepted_snapshots(snapshots.filter(is_on_time())), is_final="false"
    )
    final = derive_columns(get_accepted_snapshots(snapshots), is_final="true")
    version_filters = {"reported": "NOT is_final", "final": "is_final"}
    return summarize(
        with_month(reported.unionByName(final)),
        ["date", "unit", "ccy"],
        **{
            f"{version}_accounts": f"count_if({condition})"
            for version, condition in version_filters.items()
        },
        **{
            f"{version}_{amount}": total(amount, condition)
            for amount in ("gca", "ecl")
            for version, condition in version_filters.items()
        },
    )
