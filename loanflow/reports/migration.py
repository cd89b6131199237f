"""Account migration between categories and the resulting impairment projections."""

from pyspark.sql import DataFrame

from loanflow.functions.amounts import safe_divide, total
from loanflow.functions.codes import (
    ACCOUNT_LABEL,
    IMPAIRED,
    LOAN_TYPES,
    SNAPSHOT_CATEGORY,
    PERFORMING,
)
from loanflow.functions.months import first_day
from loanflow.functions.windows import ACCOUNT_WINDOW, CUMULATIVE_WINDOW
from loanflow.operators.calendar import Period, forward_fill_months, with_month
from loanflow.operators.frames import derive_columns, project_columns, summarize
from loanflow.operators.movements import with_movements
from loanflow.operators.panel import build_active_panel, build_reported_panel
from loanflow.schemas import ACCOUNT_KEY, ENTRY_TOTAL_TYPE

PROBATION_MONTHS = 12
# Markov chain state indices: the performing categories in order, followed by these two.
IMPAIRED_STATE = len(PERFORMING)
REPAID_STATE = len(PERFORMING) + 1


def migration_matrix(book: DataFrame, period: Period) -> DataFrame:
    """Build the monthly category migration matrix for accounts with a positive opening GCA."""
    transition_totals = summarize(
        with_movements(build_active_panel(book, period).filter("gca_op > 0")),
        ["date", "ccy", "ctgy_op", "ctgy_cl"],
        accounts="count(*)",
        exits="count_if(gca_cl = 0)",
        gca_op=total("gca_op"),
        gca_transferred=total("gca_m_tfr_i"),
        ecl_transferred=total("ecl_m_tfr_i", kind=ENTRY_TOTAL_TYPE),
    )
    return derive_columns(
        transition_totals,
        share="accounts / sum(accounts) OVER (PARTITION BY date, ccy, ctgy_op)",
    )


def account_history(book: DataFrame, period: Period) -> DataFrame:
    """Build an SCD Type 2 history of each account's category, loan type and currency.

    An unreported month closes a version. `valid_to` is exclusive, and null for current versions.
    """
    tracked_cols = ["ctgy_cl", "type", "ccy"]
    is_unchanged = " AND ".join(
        f"{name} <=> lag({name}) {ACCOUNT_WINDOW}" for name in tracked_cols
    )
    panel = derive_columns(
        build_reported_panel(book),
        goes_on=f"month_before <=> month_id - 1 AND {is_unchanged}",
    )
    versions = summarize(
        derive_columns(
            panel, version_no=f"CAST(count_if(NOT goes_on) {CUMULATIVE_WINDOW} AS int)"
        ),
        [*ACCOUNT_KEY, "version_no", *tracked_cols],
        since="min(month_id)",
        until="max(month_id)",
    )
    versions = derive_columns(
        versions,
        account=ACCOUNT_LABEL,
        valid_from=first_day("since"),
        valid_to=f"if(until = {period.last}, NULL, {first_day('until + 1')})",
        months="until - since + 1",
    )
    return project_columns(
        versions,
        "account",
        "version_no",
        "valid_from",
        "valid_to",
        "months",
        *tracked_cols,
    )


def find_cures(book: DataFrame, period: Period) -> DataFrame:
    """Find active loans that exited impairment, with the months impaired and any relapse."""
    # Impairment entries and exits alternate, so the rows before and after a cure are both entries.
    status_changes = derive_columns(
        build_reported_panel(book).filter(
            f"(ctgy_cl IN {IMPAIRED}) <> (ctgy_before IN {IMPAIRED})"
        ),
        entered=f"lag(month_id) {ACCOUNT_WINDOW}",
        relapsed=f"lead(month_id) {ACCOUNT_WINDOW}",
    )
    return project_columns(
        status_changes.filter(f"ctgy_before IN {IMPAIRED} AND bal > 0"),
        "account",
        cure_date="date",
        months_impaired="month_id - entered",
        relapse_date=first_day("relapsed"),
        outcome=f"""
            CASE
                WHEN relapsed - month_id <= {PROBATION_MONTHS} THEN 'relapsed'
                WHEN {period.last} - month_id >= {PROBATION_MONTHS} THEN 'held'
                ELSE 'too_recent'
            END""",
    )


def compute_vintage_curves(book: DataFrame, period: Period) -> DataFrame:
    """Compute cumulative impairment rates by age for monthly cohorts of new, performing accounts."""
    accounts = summarize(
        with_month(book),
        ACCOUNT_KEY,
        cohort="min(month_id)",
        impaired_in=f"min(month_id) FILTER (WHERE {SNAPSHOT_CATEGORY} IN {IMPAIRED})",
    )
    events = project_columns(
        accounts.filter("NOT impaired_in <=> cohort"),
        "cohort",
        month_id="explode(array(cohort, impaired_in))",
    )
    event_counts = summarize(
        events.filter("month_id IS NOT NULL"), ["cohort", "month_id"], n="count(*)"
    )
    cohort_window = "OVER (PARTITION BY cohort ORDER BY month_id)"
    curves = derive_columns(
        event_counts.filter(f"cohort > {period.first}"),
        accounts=f"first(n) {cohort_window}",
        impaired=f"sum(if(month_id > cohort, n, 0)) {cohort_window}",
    )
    curves = derive_columns(
        forward_fill_months(curves, ["cohort"], period.last),
        cohort=first_day("cohort"),
        age_months="month_id - cohort",
        impaired_share=safe_divide("impaired", "accounts"),
    )
    return project_columns(
        curves, "cohort", "age_months", "accounts", "impaired", "impaired_share"
    )


def compute_monthly_transitions(book: DataFrame, period: Period) -> DataFrame:
    """Return one state transition (`type`, `source`, `target`) per active, performing loan and month."""
    is_active_performing = (
        f"type IN {LOAN_TYPES} AND bal_op > 0 AND ctgy_op IN {PERFORMING}"
    )
    return project_columns(
        build_active_panel(book, period).filter(is_active_performing),
        "type",
        source=_state_index_expr("ctgy_op"),
        target=f"""
            CASE
                WHEN ctgy_cl IN {IMPAIRED} THEN {IMPAIRED_STATE}
                WHEN bal_cl <= 0 THEN {REPAID_STATE}
                ELSE {_state_index_expr("ctgy_cl")}
            END""",
    )


def impairment_term_structure(
    book: DataFrame, period: Period, max_horizon: int = 60
) -> DataFrame:
    """Compute cumulative impairment and repayment probabilities by horizon using a Markov chain.

    The states are the three performing categories, impaired and repaid. Transition probabilities
    come from each loan type's observed monthly transitions. States with no observed exits are absorbing.
    """
    states_expr = f"sequence(0, {REPAID_STATE})"

    def sum_array(array_expr: str) -> str:
        return f"aggregate({array_expr}, 0D, (so_far, value) -> so_far + value)"

    def count_transitions(condition: str) -> str:
        return sum_array(f"transform(moves, move -> if({condition}, move.n, 0))")

    # Placeholder rows keep every loan type in the result, even if it is absent from the book.
    loan_types = project_columns(
        book.sparkSession.range(1), type=f"explode(array{LOAN_TYPES})"
    )
    transitions = compute_monthly_transitions(book, period).unionByName(
        loan_types, allowMissingColumns=True
    )
    transition_counts = summarize(
        transitions, ["type", "source", "target"], n="count(*)"
    )
    probability_expr = safe_divide(
        count_transitions("move.source = i AND move.target = j"),
        count_transitions("move.source = i"),
    )
    chains = derive_columns(
        summarize(
            transition_counts, ["type"], moves="collect_list(struct(source, target, n))"
        ),
        arrivals=f"transform({states_expr}, j -> transform({states_expr}, i -> nvl({probability_expr}, double(i = j))))",
    )
    chains = derive_columns(chains, ctgy_start=f"explode(array{PERFORMING})")
    chains = derive_columns(chains, horizon=f"explode(sequence(1, {max_horizon}))")
    initial_state_expr = (
        f"transform({states_expr}, i -> double(i = {_state_index_expr('ctgy_start')}))"
    )
    step_expr = f"transform(arrivals, shares -> {sum_array('zip_with(chances, shares, (p, q) -> p * q)')})"
    return project_columns(
        derive_columns(
            chains,
            outlook=f"aggregate(sequence(1, horizon), {initial_state_expr}, (chances, _) -> {step_expr})",
        ),
        *("type", "ctgy_start", "horizon"),
        p_impaired=f"outlook[{IMPAIRED_STATE}]",
        p_repaid=f"outlook[{REPAID_STATE}]",
    )


def _state_index_expr(category_col: str) -> str:
    return f"array_position(array{PERFORMING}, {category_col}) - 1"
