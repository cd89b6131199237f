"""Test which snapshots pass validation under both partitioning strategies."""

from collections import Counter

import pytest

from loanflow.functions.months import month_id
from loanflow.operators import validation
from loanflow.operators.calendar import EMPTY_PERIOD, Period
from loanflow.operators.replication import replicate_book
from loanflow.operators.validation import (
    get_accepted_snapshots,
    get_accepted_period,
    get_rejected_rows,
    classify_snapshots,
)
from loanflow.queries.inputs import read_snapshots
from loanflow.schemas import SchemaMismatchError
from tests.support import (
    assert_matches_sql,
    count_rows_by_value,
    make_snapshot,
    snapshots,
)


def test_removes_duplicates_and_rejects_all_conflicting_rows(spark):
    raw_df = snapshots(
        spark,
        [make_snapshot(1), make_snapshot(1), make_snapshot(1, unit=None)]
        + [make_snapshot(2), make_snapshot(2), make_snapshot(2, unit=None, ccy="EUR")]
        + [make_snapshot(3, wof=None), make_snapshot(3, wof=0)]
        + [make_snapshot(4, cust=None, year=24), make_snapshot(4, year=None)],
    )
    assert count_rows_by_value(
        get_accepted_snapshots(raw_df), "mth", "unit"
    ) == Counter([(1, 10)])
    assert count_rows_by_value(
        get_rejected_rows(raw_df, classify_snapshots(raw_df)),
        "mth",
        "unit",
        "reason",
        "copies",
    ) == Counter(
        [(2, 10, "conflict", 2), (2, None, "conflict", 1)]
        + [(3, 10, "conflict", 1)] * 2
        + [(4, 10, "no_account", 1), (4, 10, "bad_month", 1)]
    )


def test_null_unit_is_filled_with_min_unit_of_earliest_valid_month(spark):
    month_units = ((1, None), (2, 30), (2, 20), (3, 5))
    rows = [make_snapshot(mth, unit=unit) for mth, unit in month_units]
    rows += [make_snapshot(1, unit=1, year=1999), make_snapshot(1, cust=2, unit=None)]
    january_df = get_accepted_snapshots(snapshots(spark, rows)).filter("mth = 1")
    assert set(count_rows_by_value(january_df, "cust", "unit")) == {(1, 20), (2, None)}


@pytest.mark.parametrize("listed", [1000, 1])
@pytest.mark.parametrize(("loan_rows", "routes"), [(0, 2), (35, 2), (10_000, 1)])
def test_skew_handling_preserves_accepted_and_rejected_rows(
    spark, messy_book, monkeypatch, listed, loan_rows, routes
):
    monkeypatch.setattr(validation, "CROWDED_ROWS", 20)
    monkeypatch.setattr(validation, "SAMPLED_SHARE", 0.5)
    monkeypatch.setattr(validation, "MAX_LISTED_LOANS", listed)
    monkeypatch.setattr(validation, "MAX_LOAN_ROWS", loan_rows)
    monkeypatch.setattr(validation, "MAX_CROWDED_LOANS", 30)
    raw_df = read_snapshots(spark, messy_book)
    assert len(validation.classify_snapshots_by_partitioning(raw_df)) == routes
    assert_matches_sql(get_accepted_snapshots(raw_df), "accepted_snapshots", messy_book)
    assert_matches_sql(
        get_rejected_rows(raw_df, classify_snapshots(raw_df)),
        "rejected_snapshots",
        messy_book,
    )


def test_validation_is_idempotent(spark, messy_book):
    revalidated_df = get_accepted_snapshots(
        get_accepted_snapshots(read_snapshots(spark, messy_book))
    )
    assert_matches_sql(revalidated_df, "accepted_snapshots", messy_book)


@pytest.mark.parametrize(
    ("balances", "period"),
    [
        ({1: [5], 4: [5]}, Period(month_id(2024, 1), month_id(2024, 4))),
        ({1: [5, 5], 4: [5, 5]}, Period(month_id(2024, 1), month_id(2024, 4))),
        (
            {1: [5, 6], 2: [5], 3: [5], 4: [5, 6]},
            Period(month_id(2024, 2), month_id(2024, 3)),
        ),
        ({1: [5, 6]}, EMPTY_PERIOD),
    ],
)
def test_accepted_period_excludes_rejected_rows(spark, balances, period):
    rows = [
        make_snapshot(mth, bal)
        for mth, month_balances in balances.items()
        for bal in month_balances
    ]
    assert get_accepted_period(snapshots(spark, rows)) == period


def test_schema_error_lists_all_mismatches(spark):
    raw_df = snapshots(spark, [make_snapshot(1)])
    with pytest.raises(
        SchemaMismatchError,
        match="gca is double, expected decimal.18,2.; ecl is missing",
    ):
        get_accepted_snapshots(
            raw_df.drop("ecl").withColumn("gca", raw_df.gca.cast("double"))
        )


def test_replication_allows_full_id_range_and_rejects_invalid_copy_counts(spark):
    book_df = snapshots(
        spark, [make_snapshot(1, cust=-(2**63)), make_snapshot(1, cust=-1)]
    )
    expected_ids = {(1, -(2**63)), (1, -1), (2, 0), (2, 2**63 - 1)}
    assert (
        set(count_rows_by_value(replicate_book(book_df, 2), "copy_no", "cust"))
        == expected_ids
    )
    with pytest.raises(OverflowError, match="beyond 64 bits"):
        replicate_book(book_df, 3)
    with pytest.raises(ValueError, match="at least 1"):
        replicate_book(book_df, 0)
