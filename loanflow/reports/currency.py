"""Month-end exchange rates and conversion of the roll-forward to euros."""

from pyspark.sql import DataFrame

from loanflow.functions.amounts import total
from loanflow.functions.codes import normalize_code
from loanflow.functions.months import first_day, to_month_id
from loanflow.operators.calendar import compute_period, forward_fill_months
from loanflow.operators.frames import (
    derive_columns,
    null_safe_join,
    project_columns,
    summarize,
)
from loanflow.schemas import ENTRY_AMOUNT_TYPE, MONEY_TOTAL_TYPE


def month_end_rates(fx_rates: DataFrame) -> DataFrame:
    """Return each currency's latest positive rate as of every month end, with its age in days.

    Rates are forward-filled with no age limit. Ties on rate date are broken by the latest
    publication time, then by the highest rate.
    """
    valid_rates = derive_columns(
        fx_rates.filter("eur_rate > 0"),
        ccy=normalize_code("ccy"),
        month_id=to_month_id("rate_date"),
    )
    latest_rates = summarize(
        valid_rates,
        ["ccy", "month_id"],
        quote="max(struct(rate_date, published_at, eur_rate))",
    )
    filled_rates = forward_fill_months(
        latest_rates, ["ccy"], compute_period(fx_rates, to_month_id("rate_date")).last
    )
    return project_columns(
        derive_columns(filled_rates, date=first_day()),
        *("ccy", "date", "quote.eur_rate", "quote.rate_date"),
        age_days="datediff(last_day(date), quote.rate_date)",
    )


def convert_to_euros(roll_forward: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert a roll-forward to euros at month-end rates. Amounts with a missing rate are null.

    Opening balances use the previous month's rate and all other amounts use the current month's,
    so the FX effect on the opening balance is reported as a separate movement.
    """
    group_key = ["ccy", "date", "bal_type", "ctgy"]
    # At this decimal precision, multiplying by a rate is exact, so each result is rounded only once.
    totals = summarize(
        derive_columns(roll_forward, ccy=normalize_code("ccy")),
        group_key,
        opening=total("amount", "m_type = 'op'", ENTRY_AMOUNT_TYPE),
        movements=total("amount", "m_type NOT IN ('op', 'cl')", ENTRY_AMOUNT_TYPE),
        closing=total("amount", "m_type = 'cl'", ENTRY_AMOUNT_TYPE),
    )
    for rate_col, date_expr in (
        ("closing_rate", "date"),
        ("opening_rate", "add_months(date, 1)"),
    ):
        totals_with_rate = null_safe_join(
            totals,
            project_columns(rates, "ccy", "eur_rate", date=date_expr),
            group_key[:2],
            "left",
        )
        totals = derive_columns(
            totals_with_rate, **{rate_col: "if(ccy = 'eur', 1.0, eur_rate)"}
        ).drop("eur_rate")
    return project_columns(
        totals,
        *group_key,
        opening_eur=f"CAST(opening * opening_rate AS {MONEY_TOTAL_TYPE})",
        movements_eur=f"CAST(movements * closing_rate AS {MONEY_TOTAL_TYPE})",
        fx_effect_eur=f"CAST(opening * (closing_rate - opening_rate) AS {MONEY_TOTAL_TYPE})",
        closing_eur=f"CAST(closing * closing_rate AS {MONEY_TOTAL_TYPE})",
    )
