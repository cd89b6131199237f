"""Challenger model that independently estimates each loan's latest allowance coverage."""

from itertools import product

from pyspark.sql import DataFrame

from loanflow.functions.windows import PRECEDING_WINDOW
from loanflow.models.training import (
    ABSOLUTE_ERROR,
    COVERAGE,
    LOAN_FEATURES,
    Evaluation,
    build_regressor,
    train_and_evaluate,
    with_master_data,
)
from loanflow.operators.calendar import Period, with_month
from loanflow.operators.frames import derive_columns

STAGES = (1, 2, 3)

# Coverage tends to persist within a stage and to scale on a transition, so every pair of previous
# and current stage gets its own intercept and its own slope on the previous coverage.
STAGE_TRANSITION_FEATURES = {
    f"from_{old}_to_{new}": f"earlier.stage = {old} AND present_stage = {new}"
    for old, new in product(STAGES, STAGES)
}
FEATURES = {
    **LOAN_FEATURES,
    **{f"in_stage_{stage}": f"present_stage = {stage}" for stage in STAGES},
    **STAGE_TRANSITION_FEATURES,
    **{
        f"coverage_{name}": f"if({condition}, earlier.coverage, 0)"
        for name, condition in STAGE_TRANSITION_FEATURES.items()
    },
    "is_poci": "poci = 'Y'",
    "written_off": "wof <> 0",
}


def coverage_challenger(
    book: DataFrame, period: Period, accounts: DataFrame, output_dir: str
) -> Evaluation:
    """Train on all earlier months and predict coverage for every loan in the latest month.

    No feature uses an allowance from the case's own month or a later one, so loans with a missing
    allowance also get an estimate.
    """
    cases = derive_columns(
        with_month(book).filter("bal > 0"),
        label=COVERAGE,
        known_stage=f"if(stage IN {STAGES}, stage, NULL)",
    )
    cases = derive_columns(
        cases,
        present_stage=f"coalesce(known_stage, last(known_stage, true) {PRECEDING_WINDOW}, 1)",
    )
    stage_coverage_expr = (
        "if(label IS NULL, NULL, struct(present_stage AS stage, label AS coverage))"
    )
    cases = derive_columns(
        cases, earlier=f"last({stage_coverage_expr}, true) {PRECEDING_WINDOW}"
    )
    cases = derive_columns(cases, is_test=f"month_id = {period.last}")
    return train_and_evaluate(
        with_master_data(cases, accounts),
        output_dir,
        shown=["cust", "unit", "stage"],
        features=FEATURES,
        estimator=build_regressor(),
        baseline_group="stage",
        loss=ABSOLUTE_ERROR,
    )
