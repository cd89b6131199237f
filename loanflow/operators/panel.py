"""Build an account-month panel from a loan book, with opening and closing positions.

Unreported months have zero balances, so their rows can be derived from adjacent reported rows. A
single window over the reported rows collects the lag and lead values, and each row is then exploded
to fill the adjacent gaps. No calendar join is needed, and the generated rows are never shuffled or
sorted.

A book has one row per account and valid month, so no window partition exceeds 1,200 rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loanflow.functions.codes import ACCOUNT_LABEL, SNAPSHOT_CATEGORY, INITIAL_CATEGORY
from loanflow.functions.months import first_day, year_of
from loanflow.functions.windows import (
    PRECEDING_WINDOW,
    ACCOUNT_WINDOW,
    CUMULATIVE_WINDOW,
    LIFETIME_WINDOW,
)
from loanflow.operators.calendar import Period, with_month
from loanflow.operators.frames import (
    derive_columns,
    null_safe_join,
    project_columns,
    union_by_name,
    summarize,
)
from loanflow.schemas import ACCOUNT_KEY, FLOW_AMOUNT_TYPE, SNAPSHOT_AMOUNT_COLUMNS
from loanflow.sources.workspace import checkpoint

BALANCES = ("gca", "bal", "ecl")

# The columns of an account-month that determine its ledger entries.
POSITION_COLUMNS = (
    *(
        "account",
        "month_id",
        "date",
        "is_base",
        "type",
        "pryr",
        "prlt",
        "bal_pr",
        "wof_to_date",
    ),
    *(
        "gca_op",
        "bal_op",
        "ecl_op",
        "ctgy_op",
        "gca_cl",
        "bal_cl",
        "ecl_cl",
        "wof_cl",
        "ctgy_cl",
    ),
)


def build_reported_panel(
    book: DataFrame, *, look_ahead: bool = True, carried: DataFrame | None = None
) -> DataFrame:
    """Return the book's rows with zero-filled amounts, a category and account history columns.

    Missing or invalid categories are forward-filled per account. A null `ccy` or `type` is filled
    with the account's earliest value, which may come from a later month unless `look_ahead` is
    False. Columns ending in `_before` describe the account's previous reported row.

    Accounts can resume from `carried` state (see `operators.carried`). The state enters the window
    as one extra row, flagged `brought_forward`, that replaces all earlier rows. It has no currency.
    """
    df = derive_columns(
        with_month(book),
        own_ctgy=SNAPSHOT_CATEGORY,
        **{name: f"coalesce({name}, 0)" for name in SNAPSHOT_AMOUNT_COLUMNS},
    )
    first_month, first_bal = "month_id", "bal"
    if carried is not None:
        df = union_by_name(df, _build_brought_forward_rows(carried))
        first_month = "coalesce(first_month, month_id)"
        first_bal = "coalesce(first_bal, bal)"
    fill_window = LIFETIME_WINDOW if look_ahead else CUMULATIVE_WINDOW
    df = derive_columns(
        df,
        month_before=f"lag(month_id) {ACCOUNT_WINDOW}",
        month_after=f"lead(month_id) {ACCOUNT_WINDOW}",
        **{
            f"{name}_before": f"lag({name}) {ACCOUNT_WINDOW}"
            for name in (*BALANCES, "ccy")
        },
        ctgy_before=f"coalesce(last(own_ctgy, true) {PRECEDING_WINDOW}, {INITIAL_CATEGORY})",
        ctgy_cl=f"coalesce(last(own_ctgy, true) {CUMULATIVE_WINDOW}, {INITIAL_CATEGORY})",
        wof_to_date=f"CAST(sum(wof) {CUMULATIVE_WINDOW} AS {FLOW_AMOUNT_TYPE})",
        first_month=f"first({first_month}) {CUMULATIVE_WINDOW}",
        first_bal=f"first({first_bal}) {CUMULATIVE_WINDOW}",
        first_ccy=f"first(ccy, true) {fill_window}",
        first_type=f"first(type, true) {fill_window}",
    )
    return derive_columns(
        df,
        account=ACCOUNT_LABEL,
        ccy="coalesce(ccy, first_ccy)",
        ccy_before="coalesce(ccy_before, first_ccy)",
        type="coalesce(type, first_type)",
    )


def build_dense_panel(book: DataFrame, period: Period) -> DataFrame:
    """Return one row per account and month of `period`, which must cover the book."""
    return spread(
        build_reported_panel(book),
        period.first,
        start=f"if(month_before IS NULL, {period.first}, reported_in)",
        stop=f"coalesce(month_after - 1, {period.last})",
    )


def build_active_panel(
    book: DataFrame,
    period: Period,
    *,
    look_ahead: bool = True,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of `build_dense_panel` for each reported month and the month after it.

    All other months open and close at zero in the same category, so they have no movements.
    Omitting them limits the output to two rows per snapshot, regardless of the period's length.
    Accounts with `carried` state only get rows after the last month in that state.
    """
    panel = spread(
        build_reported_panel(book, look_ahead=look_ahead, carried=carried),
        period.first,
        start="reported_in",
        stop=f"least(reported_in + 1, month_after - 1, {period.last})",
    )
    return (
        panel
        if carried is None
        else panel.filter("brought_forward IS NULL OR NOT observed")
    )


def aggregate_monthly_totals(
    active_panel: DataFrame, period: Period, **sums: str
) -> DataFrame:
    """Compute partial sums of the active panel by `unit`, `ccy`, `type` and month, after the base month.

    Groups that would contain only inactive accounts in `build_dense_panel` get a row of nulls, so
    reports include every group without building the dense panel.
    """
    group_cols = ["unit", "ccy", "type", "month_id"]
    default_cols = ["unit", "first_ccy", "first_type"]
    count_exprs = {
        "n_reported": "count_if(observed)",
        "n_new": "count_if(month_id = first_month)",
    }
    partial_sums = checkpoint(
        summarize(active_panel, [*group_cols, *default_cols[1:]], **count_exprs, **sums)
    )
    month_spine = derive_columns(
        summarize(partial_sums, default_cols, n_accounts="sum(n_new)"),
        month_id=f"explode(sequence({period.first}, {period.last}))",
    )
    reported = summarize(
        partial_sums, [*default_cols, "month_id"], n_reported="sum(n_reported)"
    )
    inactive = null_safe_join(
        month_spine,
        reported,
        [*default_cols, "month_id"],
        "anti",
        also="n_reported = n_accounts",
    )
    inactive = project_columns(
        inactive, "unit", "month_id", ccy="first_ccy", type="first_type"
    )
    totals = project_columns(partial_sums, *group_cols, *sums).unionByName(
        inactive, allowMissingColumns=True
    )
    return derive_columns(totals.filter(f"month_id > {period.first}"), date=first_day())


def spread(reported: DataFrame, base: int | str, start: str, stop: str) -> DataFrame:
    """Explode each reported row into one row per month from `start` to `stop`, inclusive.

    `base` is the first month of the period.
    """
    panel = reported.withColumnRenamed("month_id", "reported_in").withColumn(
        "month_id", expr(f"explode(sequence({start}, {stop}))")
    )
    panel = derive_columns(
        panel,
        observed="month_id = reported_in",
        not_yet_open="month_id < reported_in",
        is_base=f"month_id = {base}",
    )
    fill_values = {**dict.fromkeys(BALANCES, "0"), "ccy": "first_ccy"}
    opening_exprs = {f"{name}_op": f"""
            CASE
                WHEN is_base THEN NULL
                WHEN month_id - 1 = month_before THEN {name}_before
                WHEN month_id - 1 = reported_in THEN {name}
                ELSE {fill_value}
            END""" for name, fill_value in fill_values.items()}
    reported_only_cols = ("year", "mth", "stage", "poci", "own_ctgy")
    panel = derive_columns(
        panel,
        date=first_day(),
        **{name: f"if(observed, {name}, NULL)" for name in reported_only_cols},
        **{name: f"if(observed, {name}, first_{name})" for name in ("ccy", "type")},
        **{name: f"if(observed, {name}, 0)" for name in ("pryr", "prlt")},
        **{f"{name}_cl": f"if(observed, {name}, 0)" for name in (*BALANCES, "wof")},
        **opening_exprs,
        ctgy_cl="if(not_yet_open, ctgy_before, ctgy_cl)",
        ctgy_op="if(is_base, NULL, if(month_id > reported_in, ctgy_cl, ctgy_before))",
        bal_pr=f"if(first_month = {base}, first_bal, 0)",
        wof_to_date="if(not_yet_open, 0, wof_to_date)",
    )
    return panel.drop(
        *BALANCES,
        "wof",
        "reported_in",
        "not_yet_open",
        "month_after",
        *(f"{name}_before" for name in (*BALANCES, "month", "ctgy", "ccy")),
        "first_bal",
    )


def _build_brought_forward_rows(carried: DataFrame) -> DataFrame:
    return project_columns(
        carried.filter("last_month IS NOT NULL"),
        *(*ACCOUNT_KEY, *BALANCES, "first_month", "first_bal"),
        month_id="last_month",
        year=year_of("last_month"),
        mth="last_month % 12 + 1",
        type="first_type",
        own_ctgy="last_ctgy",
        wof="wof_to_date",
        brought_forward="true",
    )
