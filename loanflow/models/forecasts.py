"""Forecast impairment and final repayment.

The test month is the latest with a fully observed outcome. Training data ends one horizon before
it, so no training label leaks data from after the test month. Features use no future data.
"""

from pyspark.sql import DataFrame

from loanflow.functions.amounts import clamp, safe_divide
from loanflow.functions.codes import IMPAIRED, PERFORMING
from loanflow.functions.months import to_month_id
from loanflow.functions.windows import (
    ACCOUNT_WINDOW,
    CUMULATIVE_WINDOW,
    next_months_window,
)
from loanflow.models.training import (
    COVERAGE,
    LOAN_FEATURES,
    SQUARED_ERROR,
    Evaluation,
    build_classifier,
    train_and_evaluate,
    with_master_data,
)
from loanflow.operators.calendar import Period, with_month
from loanflow.operators.frames import derive_columns
from loanflow.operators.panel import build_reported_panel

IMPAIRMENT_HORIZON = 12
REPAYMENT_HORIZON = 6

# The bank's own allowance is the best predictor of risk, unless it is missing or out of range.
HAS_PARTIAL_COVERAGE = "coverage > 0 AND coverage < 1"

IMPAIRMENT_FEATURES = {
    **LOAN_FEATURES,
    **{f"in_{ctgy}": f"ctgy_cl = {ctgy}" for ctgy in PERFORMING},
    **{
        f"rated_in_{ctgy}": f"ctgy_cl = {ctgy} AND {HAS_PARTIAL_COVERAGE}"
        for ctgy in PERFORMING
    },
    **{
        f"log_percent_in_{ctgy}": f"if(ctgy_cl = {ctgy} AND {HAS_PARTIAL_COVERAGE}, ln(100 * coverage), 0)"
        for ctgy in PERFORMING
    },
    "impaired_before": "was_impaired",
    "newly_migrated": "ctgy_cl <> ctgy_before",
    "balance_rising": "bal > bal_before",
}

REPAYMENT_FEATURES = {
    **LOAN_FEATURES,
    "overdue": "months_left < 0",
    "due_now": "months_left = 0",
    "due_in_horizon": f"months_left BETWEEN 1 AND {REPAYMENT_HORIZON}",
    "due_just_after": f"months_left = {REPAYMENT_HORIZON + 1}",
    "on_course": "pace = 1",
    "on_course_undated": "pace = 1 AND months_left IS NULL",
    "repayment_pace": "pace",
    "in_stage_2": "stage = 2",
    "in_stage_3": "stage = 3",
}


def impairment_forecast(
    book: DataFrame, period: Period, accounts: DataFrame, output_dir: str
) -> Evaluation:
    """Predict the probability that a performing loan becomes credit-impaired within 12 months."""
    account_months = derive_columns(
        build_reported_panel(book, look_ahead=False),
        label=f"(bool_or(ctgy_cl IN {IMPAIRED}) {next_months_window(IMPAIRMENT_HORIZON)}) IS TRUE",
        was_impaired=f"bool_or(ctgy_cl IN {IMPAIRED}) {CUMULATIVE_WINDOW}",
        coverage=COVERAGE,
    )
    cases = _split_train_test(
        account_months.filter(f"bal > 0 AND ctgy_cl IN {PERFORMING}"),
        period,
        IMPAIRMENT_HORIZON,
    )
    return train_and_evaluate(
        with_master_data(cases, accounts),
        output_dir,
        shown=["account", "date", "ctgy_cl"],
        features=IMPAIRMENT_FEATURES,
        estimator=build_classifier(),
        baseline_group="ctgy_cl",
        loss=SQUARED_ERROR,
    )


def repayment_forecast(
    book: DataFrame, period: Period, accounts: DataFrame, output_dir: str
) -> Evaluation:
    """Predict the probability that a term loan is fully repaid within 6 months, with no write-off."""
    horizon_window = next_months_window(REPAYMENT_HORIZON)
    account_months = derive_columns(
        with_month(book),
        label=f"count_if(bal = 0) {horizon_window} > 0 AND count_if(wof <> 0) {horizon_window} = 0",
        last_payment=f"lag(bal) {ACCOUNT_WINDOW} - bal",
    )
    cases = _split_train_test(
        account_months.filter("type = 'term' AND bal > 0"), period, REPAYMENT_HORIZON
    )
    cases = derive_columns(
        with_master_data(cases, accounts),
        months_left=f"{to_month_id('matures_on')} - month_id",
        pace=clamp(safe_divide(f"{REPAYMENT_HORIZON} * last_payment", "bal")),
    )
    return train_and_evaluate(
        cases,
        output_dir,
        shown=["cust", "unit", "date"],
        features=REPAYMENT_FEATURES,
        estimator=build_classifier(),
        baseline_group="'all'",
        loss=SQUARED_ERROR,
    )


def _split_train_test(cases: DataFrame, period: Period, horizon: int) -> DataFrame:
    test_month = period.last - horizon
    flagged = derive_columns(cases, is_test=f"month_id = {test_month}")
    return flagged.filter(f"is_test OR month_id <= {test_month - horizon}")
