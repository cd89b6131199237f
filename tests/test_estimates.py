"""Test that sketch-based estimates stay within their stated error bounds."""

import math

import pytest

from loanflow.queries import risk
from loanflow.queries.catalog import load_reference_sql
from loanflow.reports.estimates import PERCENTILES
from tests.support import run_sql

EXACT_LOANS_SQL = """
    WITH live AS (
        SELECT DISTINCT unnest([unit, NULL]) AS unit, make_date(year, mth, 1) AS date, cust
        FROM loan_snapshots
        WHERE cust IS NOT NULL AND unit IS NOT NULL AND bal <> 0
            AND year BETWEEN 2000 AND 2099 AND mth BETWEEN 1 AND 12
    )
    SELECT m.unit, m.date, count(DISTINCT cust) AS loans
    FROM (SELECT DISTINCT unit, date FROM live) m
    JOIN live ON live.unit IS NOT DISTINCT FROM m.unit
        AND live.date BETWEEN m.date - INTERVAL 11 MONTH AND m.date
    GROUP BY ALL"""

SORTED_COVERAGES_SQL = f"""
    SELECT date, stage, list_sort(list(-ecl::DOUBLE / bal::DOUBLE)) AS coverages
    FROM ({load_reference_sql("dated_snapshots")})
    WHERE bal > 0 AND ecl IS NOT NULL AND stage IN (1, 2, 3)
    GROUP BY ALL"""


@pytest.fixture(params=["large", "messy"])
def book_dir(request, data_dir, messy_book):
    return messy_book if request.param == "messy" else f"{data_dir}/sf0.1"


def test_trailing_loan_counts_are_within_five_percent(spark, book_dir, tmp_path):
    exact_counts = {
        (r["unit"], r["date"]): r["loans"]
        for r in run_sql(book_dir, EXACT_LOANS_SQL).to_pylist()
    }
    rows = risk.approx_active_accounts(spark, book_dir, str(tmp_path)).collect()
    assert len(rows) == len(exact_counts)
    assert {(r.unit, r.date): r.loans_12m for r in rows} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )
    sketches_df = spark.read.parquet(f"{tmp_path}/loan_sketches")
    assert sketches_df.filter("length(sketch) > 10000").isEmpty()


def test_percentile_rank_error_is_within_half_a_percent(spark, book_dir):
    groups = run_sql(book_dir, SORTED_COVERAGES_SQL).to_pylist()
    coverages = {
        (group["date"], group["stage"]): group["coverages"] for group in groups
    }
    rows = risk.approx_coverage_quantiles(spark, book_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*g, p) for g in coverages for p in PERCENTILES
    )
    for row in rows:
        values = coverages[row.date, row.stage]
        min_rank = max(math.floor((row.pct / 100 - 0.005) * len(values)), 1)
        max_rank = min(
            math.ceil((row.pct / 100 + 0.005) * len(values)) + 1, len(values)
        )
        assert row.accounts == len(values)
        assert values[min_rank - 1] <= row.coverage <= values[max_rank - 1]
