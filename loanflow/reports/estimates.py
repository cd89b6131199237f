"""Approximate distinct counts and percentiles computed from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanflow.functions.amounts import safe_divide
from loanflow.functions.months import SNAPSHOT_MONTH, first_day
from loanflow.operators.calendar import with_month
from loanflow.operators.frames import derive_columns, project_columns, summarize
from loanflow.operators.validation import HAS_VALID_KEY

# 2^14 HyperLogLog registers take about 8 KB and have a standard error of 0.8%.
HLL_PRECISION = 14

# A percentile's rank error is at most 0.1% of the group size.
PERCENTILE_ACCURACY = 1000
PERCENTILES = (5, 25, 50, 75, 95, 99)


def build_loan_sketches(snapshots: DataFrame) -> DataFrame:
    """Build an HLL sketch of loans with a balance per unit and month. Duplicates have no effect."""
    active_loans = snapshots.filter(
        f"{HAS_VALID_KEY} AND unit IS NOT NULL AND bal <> 0"
    )
    return summarize(
        derive_columns(active_loans, month_id=SNAPSHOT_MONTH),
        ["unit", "month_id"],
        sketch=f"hll_sketch_agg(cust, {HLL_PRECISION})",
    )


def estimate_trailing_distinct_loans(sketches: DataFrame) -> DataFrame:
    """Estimate trailing 12-month distinct loans per unit from `build_loan_sketches` output.

    Rows with a null unit hold the estimate across all units.
    """
    overall_sketches = summarize(sketches, ["month_id"], sketch="hll_union_agg(sketch)")
    monthly_sketches = sketches.unionByName(overall_sketches, allowMissingColumns=True)
    window_counts = summarize(
        derive_columns(
            monthly_sketches, window_end="explode(sequence(month_id, month_id + 11))"
        ),
        ["unit", "window_end"],
        loans_12m="hll_sketch_estimate(hll_union_agg(sketch))",
        latest="max(month_id)",
    )
    reported_months = derive_columns(
        window_counts.filter("latest = window_end"), date=first_day("window_end")
    )
    return project_columns(reported_months, "unit", "date", "loans_12m")


def estimate_coverage_quantiles(
    book: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the coverage ratio (allowance / balance) by month and stage."""
    percentiles_expr = f"array({', '.join(map(str, percentiles))})"
    probabilities_expr = f"array({', '.join(f'{pct} / 100' for pct in percentiles)})"
    quantiles = summarize(
        with_month(book).filter("bal > 0 AND ecl IS NOT NULL AND stage IN (1, 2, 3)"),
        ["date", "stage"],
        accounts="count(*)",
        estimates=f"approx_percentile({safe_divide('-ecl', 'bal')}, {probabilities_expr}, {PERCENTILE_ACCURACY})",
    )
    exploded_quantiles = quantiles.selectExpr(
        "*", f"inline(arrays_zip({percentiles_expr}, estimates)) AS (pct, coverage)"
    )
    return project_columns(
        exploded_quantiles, "date", "stage", "pct", "accounts", "coverage"
    )
