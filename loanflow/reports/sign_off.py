"""Period sign-off reports: reconciliation gaps, write-off approvals, outliers and audit sampling."""

from pyspark.sql import DataFrame

from loanflow.functions.amounts import total
from loanflow.operators.calendar import Period
from loanflow.operators.frames import (
    derive_columns,
    null_safe_join,
    project_columns,
    summarize,
)
from loanflow.operators.movements import filter_unreconciled, with_movements
from loanflow.operators.ordering import compute_lower_medians, sample_systematic
from loanflow.operators.panel import build_active_panel
from loanflow.operators.write_offs import with_monthly_write_offs
from loanflow.schemas import ACCOUNT_KEY, FLOW_AMOUNT_TYPE, MONEY_TOTAL_TYPE
from loanflow.sources.workspace import materialize_lookup, stage

RATE_TYPE = "decimal(30,6)"


def reconciliation_gaps(book: DataFrame, period: Period) -> DataFrame:
    """Return unreconciled account-months with the cause of each gap (null where there is no gap).

    A carrying amount gap comes from a flow with no direction or no loan type to classify it by. An
    allowance gap comes from a remeasurement with no coverage ratio, or from having no flows at all.
    """
    gca_cause = "if(bal_cl = bal_op, 'write_off_on_unchanged_balance', 'unknown_type')"
    ecl_cause = "if(cover IS NULL, 'movement_on_empty_account', 'unknown_type')"
    return project_columns(
        filter_unreconciled(build_active_panel(book, period)),
        *("account", "date", "ccy", "gca_ch", "ecl_ch"),
        gca_cause=f"if(gca_ch = 0, NULL, {gca_cause})",
        ecl_cause=f"if(ecl_ch = 0, NULL, {ecl_cause})",
    )


def write_off_tie_out(
    book: DataFrame, units: DataFrame, approvals: DataFrame
) -> DataFrame:
    """Compare booked write-offs with approved amounts for each account and month."""
    write_offs = with_monthly_write_offs(book, units).filter("wof_month <> 0")
    booked = project_columns(write_offs, *ACCOUNT_KEY, "date", "wof_month")
    valid_approvals = approvals.filter(
        "cust IS NOT NULL AND amount IS NOT NULL"
    ).distinct()
    approved = project_columns(
        valid_approvals,
        *ACCOUNT_KEY,
        "amount",
        date="trunc(CAST(approved_at AS date), 'month')",
    )
    monthly_totals = summarize(
        booked.unionByName(approved, allowMissingColumns=True),
        [*ACCOUNT_KEY, "date"],
        booked=total("wof_month", kind=FLOW_AMOUNT_TYPE),
        approved=total("amount"),
        approvals="count(amount)",
    )
    status = """
        CASE
            WHEN approvals = 0 THEN 'not_approved'
            WHEN booked = 0 THEN 'not_booked'
            WHEN booked = approved THEN 'matched'
            ELSE 'amount_differs'
        END"""
    return derive_columns(monthly_totals, status=status)


def find_remeasurement_outliers(
    book: DataFrame, period: Period, mad_threshold: int = 10, min_peers: int = 20
) -> DataFrame:
    """Find accounts whose ratio of remeasurement to opening balance is an outlier among peers.

    Peers stayed in the same category in the same month. Distance from their median rate is measured
    in multiples of the median absolute deviation (MAD, column `spread`). Both medians are exact.
    """
    peer_keys = ["date", "ctgy_cl"]
    same_category = with_movements(
        build_active_panel(book, period).filter("ctgy_cl = ctgy_op AND bal_op > 0")
    )
    # Every remeasurement fits the narrower type, which gives the quotient a larger decimal scale.
    rate = f"CAST(CAST(ecl_m_rem AS decimal(21,4)) / bal_op AS {RATE_TYPE})"
    rates = stage(
        project_columns(
            same_category, *peer_keys, "ecl_m_rem", cust="account", rate=rate
        )
    )
    rates = rates.filter("rate IS NOT NULL")

    medians = compute_lower_medians(rates, peer_keys, "rate").filter(
        f"size >= {min_peers}"
    )
    medians = materialize_lookup(
        project_columns(medians, *peer_keys, peers="size", median_rate="median")
    )
    rates = derive_columns(
        null_safe_join(rates, medians, peer_keys, "inner"),
        distance="abs(rate - median_rate)",
    )

    mads = compute_lower_medians(rates, peer_keys, "distance").filter("median > 0")
    mads = materialize_lookup(
        project_columns(mads, *peer_keys, spread=f"CAST(median AS {RATE_TYPE})")
    )
    outliers = null_safe_join(rates, mads, peer_keys, "inner").filter(
        f"distance > {mad_threshold} * spread"
    )
    return project_columns(
        outliers,
        "cust",
        *peer_keys,
        "ecl_m_rem",
        "rate",
        "median_rate",
        "spread",
        "peers",
    )


def select_audit_sample(book: DataFrame, sample_size: int = 100) -> DataFrame:
    """Select a deterministic monetary-unit sample of December balances per year and currency.

    Loans are ordered by account and selected at `sample_size` evenly spaced points along the
    cumulative carrying amount, so larger loans are more likely to be sampled.
    """
    group_keys = ["year", "ccy"]
    population = project_columns(
        book.filter("mth = 12 AND gca > 0"), *group_keys, *ACCOUNT_KEY, "gca"
    )
    return project_columns(
        sample_systematic(
            stage(population), group_keys, ACCOUNT_KEY, "gca", sample_size
        ),
        *group_keys,
        *ACCOUNT_KEY,
        "gca",
        running_gca=f"CAST(running AS {MONEY_TOTAL_TYPE})",
        hits="hits",
    )
