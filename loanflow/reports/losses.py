"""Realized losses on impaired loans and expected losses on active loans."""

import numpy as np
from pyspark.sql import DataFrame

from loanflow.functions.amounts import clamp, safe_divide, total
from loanflow.functions.codes import ACCOUNT_LABEL, IMPAIRED, LOAN_TYPES, PERFORMING
from loanflow.functions.months import first_day, to_month_id
from loanflow.functions.windows import ACCOUNT_WINDOW, CUMULATIVE_WINDOW
from loanflow.operators.calendar import Period
from loanflow.operators.frames import (
    derive_columns,
    null_safe_join,
    aggregate_scalar,
    project_columns,
    summarize,
)
from loanflow.operators.panel import build_reported_panel
from loanflow.operators.write_offs import convert_write_offs_to_monthly
from loanflow.reports.migration import (
    IMPAIRED_STATE,
    REPAID_STATE,
    compute_monthly_transitions,
)
from loanflow.schemas import ACCOUNT_KEY, FLOW_AMOUNT_TYPE

DEFAULT_LIFETIME_MONTHS = 60


def compute_workout_losses(
    book: DataFrame, period: Period, units: DataFrame
) -> DataFrame:
    """Compute the share written off for each impairment episode with a positive exposure.

    An episode is a maximal run of reported months in an impaired category. Its exposure is the first
    month's balance before that month's write-off. The outcome is 'cured' if the account continues
    with a balance, 'open' if the episode has one in the period's last month, and 'closed' otherwise.
    """
    panel = derive_columns(
        build_reported_panel(convert_write_offs_to_monthly(book, units)),
        spell=f"count_if(ctgy_cl NOT IN {IMPAIRED}) {CUMULATIVE_WINDOW}",
        bal_after=f"lead(bal) {ACCOUNT_WINDOW}",
    )
    episodes = summarize(
        panel.filter(f"ctgy_cl IN {IMPAIRED}"),
        [*ACCOUNT_KEY, "spell"],
        onset="min(struct(month_id, type, ccy, bal + wof AS exposure))",
        latest="max(struct(month_id, bal, bal_after))",
        written_off=total("wof"),
    )
    return project_columns(
        episodes.filter("onset.exposure > 0"),
        account=ACCOUNT_LABEL,
        start_date=first_day("onset.month_id"),
        end_date=first_day("latest.month_id"),
        type="onset.type",
        ccy="onset.ccy",
        exposure=f"CAST(onset.exposure AS {FLOW_AMOUNT_TYPE})",
        written_off="written_off",
        loss_rate=clamp(safe_divide("written_off", "onset.exposure")),
        outcome=f"""
            CASE
                WHEN latest.bal_after > 0 THEN 'cured'
                WHEN latest.month_id = {period.last} AND latest.bal > 0 THEN 'open'
                ELSE 'closed'
            END""",
    )


def compute_expected_losses(
    book: DataFrame, period: Period, units: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Estimate each active loan's 12-month and lifetime ECL from history, alongside the booked ECL.

    Monthly loss is exposure times the marginal impairment probability times loss given default
    (LGD), discounted at the loan's interest rate. LGD is the mean loss rate of the loan type's
    completed workouts. Term loans amortize linearly to maturity, and impaired loans apply LGD to
    the full balance immediately. Losses are null if the type is unknown or has no completed workout.

    Only the two LGDs and the transition counts between five states are collected to the driver.
    """
    completed_workouts = compute_workout_losses(book, period, units).filter(
        f"outcome <> 'open' AND type IN {LOAN_TYPES}"
    )
    lgd_rows = summarize(
        completed_workouts, ["type"], severity="avg(loss_rate)"
    ).collect()
    remaining_months_expr = f"{to_month_id('matures_on')} - {period.last}"
    max_horizon = aggregate_scalar(
        accounts, f"greatest(max({remaining_months_expr}), {DEFAULT_LIFETIME_MONTHS})"
    )
    curves = _compute_impairment_curves(
        compute_monthly_transitions(book, period), max_horizon
    )

    active_loans = build_reported_panel(book).filter(
        f"month_id = {period.last} AND bal > 0"
    )
    loan_terms = project_columns(accounts, "cust", "matures_on", "interest_rate")
    lgd_cases = " ".join(
        f"WHEN type = '{loan_type}' THEN {lgd}D" for loan_type, lgd in lgd_rows
    )
    curve_cases = " ".join(
        f"WHEN type = '{loan_type}' AND ctgy_cl = {ctgy} THEN from_json('{curve}', 'array<double>')"
        for (loan_type, ctgy), curve in curves.items()
    )
    has_fixed_term = "type = 'term' AND matures_on IS NOT NULL"
    loans = derive_columns(
        null_safe_join(active_loans, loan_terms, ["cust"], "left"),
        life=f"if({has_fixed_term}, greatest({remaining_months_expr}, 1), {DEFAULT_LIFETIME_MONTHS})",
        growth="1 + double(greatest(interest_rate, 0)) / 12",
        at_stake=f"double(bal) * CASE {lgd_cases} WHEN true THEN double(NULL) END",
        chances=f"CASE {curve_cases} END",
    )

    def build_loss_expr(horizon_expr: str) -> str:
        exposure_factor = "if(type = 'term', (life - h + 1) / life, 1)"
        merge_expr = (
            f"(share, h) -> share + {exposure_factor} * chances[h - 1] / pow(growth, h)"
        )
        loss_factor = f"aggregate(sequence(1, least({horizon_expr}, size(chances))), 0D, {merge_expr})"
        return f"at_stake * if(ctgy_cl IN {IMPAIRED}, 1, {loss_factor})"

    return project_columns(
        derive_columns(
            loans,
            loss_12m=build_loss_expr("least(life, 12)"),
            loss_lifetime=build_loss_expr("life"),
        ),
        *(
            "account AS cust",
            "ccy",
            "type",
            "ctgy_cl",
            "bal AS bal_cl",
            "-ecl AS booked",
        ),
        *("life", "loss_12m", "loss_lifetime"),
        recalculated="if(ctgy_cl = 1, loss_12m, loss_lifetime)",
    )


def _compute_impairment_curves(
    transitions: DataFrame, max_horizon: int
) -> dict[tuple[str, int], list[float]]:
    """Compute monthly marginal impairment probabilities by loan type and starting category.

    A curve stops early once its cumulative probability has been unchanged in double precision for
    enough months to reach any state. Distant maturities therefore add no cost after convergence.
    """
    count_matrices = {
        loan_type: np.zeros((len(PERFORMING), REPAID_STATE + 1))
        for loan_type in LOAN_TYPES
    }
    for loan_type, source, target, n in summarize(
        transitions, transitions.columns, n="count(*)"
    ).collect():
        count_matrices[loan_type][source, target] = n
    curves = {}
    for loan_type, counts in count_matrices.items():
        transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        marginal_probs, cumulative_probs, stable_months = (
            [transition_matrix[:, IMPAIRED_STATE]],
            0,
            0,
        )
        while len(marginal_probs) < max_horizon and stable_months < len(PERFORMING):
            stable_months = (
                stable_months + 1
                if (cumulative_probs + marginal_probs[-1] == cumulative_probs).all()
                else 0
            )
            cumulative_probs = cumulative_probs + marginal_probs[-1]
            marginal_probs.append(
                transition_matrix[:, :IMPAIRED_STATE] @ marginal_probs[-1]
            )
        curves |= {
            (loan_type, ctgy): curve
            for ctgy, curve in zip(PERFORMING, np.transpose(marginal_probs).tolist())
        }
    return curves
