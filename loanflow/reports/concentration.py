"""Borrower concentration metrics for the gross carrying amount.

Results are exact but avoid a full sort of the borrowers. Borrowers are aggregated into narrow
exposure bands, and only the bands containing the largest borrowers or the 50% cumulative exposure
threshold are then broken down by distinct amount.
"""

from pyspark.sql import DataFrame

from loanflow.functions.amounts import safe_divide, total
from loanflow.operators.calendar import with_month
from loanflow.operators.frames import (
    derive_columns,
    null_safe_join,
    project_columns,
    summarize,
)
from loanflow.operators.sizing import repartition_by_size
from loanflow.sources.workspace import materialize_lookup, stage

GROUP_KEY = ("date", "ccy")
TOP_N = 10

# Log-scale bands are about 0.1% wide, so fewer than 60,000 cover the full range of amounts.
EXPOSURE_BAND = "floor(1000 * ln(exposure))"
CROSSES_HALF_EXPOSURE = "2 * amount_above < gca AND gca <= 2 * (amount_above + amount)"


def borrower_concentration(
    book: DataFrame, accounts: DataFrame, size: int = 0
) -> DataFrame:
    """Compute the top-ten share, Herfindahl index and fewest borrowers covering half the exposure.

    Results are per month and currency. `size` is the book's approximate row count and determines
    the number of partitions used to aggregate exposures.
    """
    exposures = stage(
        derive_columns(_aggregate_exposures(book, accounts, size), band=EXPOSURE_BAND)
    )
    bands = _aggregate_tiers(derive_columns(exposures, level="0"))
    bands_to_refine = bands.filter(
        f"borrowers_above < {TOP_N} OR {CROSSES_HALF_EXPOSURE}"
    )
    bands_to_refine = materialize_lookup(
        project_columns(bands_to_refine, *GROUP_KEY, "band", decisive="true")
    )
    flagged_exposures = null_safe_join(
        exposures, bands_to_refine, [*GROUP_KEY, "band"], "left"
    )
    tiers = _aggregate_tiers(
        derive_columns(flagged_exposures, level="if(decisive, exposure, NULL)")
    )

    top_n_count_expr = f"int(greatest(least({TOP_N} - borrowers_above, borrowers), 0))"
    count_to_half_expr = "(gca - 2 * amount_above - 0.01) DIV (2 * level) + 1"
    return summarize(
        tiers,
        GROUP_KEY,
        borrowers="sum(borrowers)",
        gca="max(gca)",
        top10_share=safe_divide(f"sum(level * {top_n_count_expr})", "max(gca)"),
        herfindahl="sum(squares) / pow(max(gca), 2)",
        borrowers_for_half=f"max(borrowers_above + {count_to_half_expr}) FILTER (WHERE {CROSSES_HALF_EXPOSURE})",
    )


def _aggregate_exposures(book: DataFrame, accounts: DataFrame, size: int) -> DataFrame:
    """Sum positive carrying amounts per borrower, or per loan when the borrower is unknown."""
    borrower_lookup = project_columns(accounts, "cust", "borrower_id")
    loans = derive_columns(
        with_month(book).filter("gca > 0").join(borrower_lookup, "cust", "left"),
        lone_loan="if(borrower_id IS NULL, cust, NULL)",
    )
    borrower_key = [*GROUP_KEY, "borrower_id", "lone_loan"]
    borrowers = summarize(
        repartition_by_size(loans, borrower_key, size),
        borrower_key,
        exposure="sum(gca)",
    )
    return project_columns(borrowers, *GROUP_KEY, "exposure")


def _aggregate_tiers(exposures: DataFrame) -> DataFrame:
    """Aggregate by `band` and `level`, adding running totals of higher tiers and the group total."""
    tiers = summarize(
        exposures,
        [*GROUP_KEY, "band", "level"],
        borrowers="count(*)",
        amount=total("exposure"),
        squares="sum(pow(exposure, 2))",
    )
    partition_clause = f"PARTITION BY {', '.join(GROUP_KEY)}"
    descending_window = f"OVER ({partition_clause} ORDER BY band DESC, level DESC)"
    return derive_columns(
        tiers,
        borrowers_above=f"sum(borrowers) {descending_window} - borrowers",
        amount_above=f"sum(amount) {descending_window} - amount",
        gca=f"sum(amount) OVER ({partition_clause})",
    )
