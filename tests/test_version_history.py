"""Test ledger version history against a full recomputation of the ledger at each close."""

from collections import Counter
from datetime import date, datetime

import duckdb
import pytest

from loanflow.operators import versions as versioning
from loanflow.plans.version_history import read_ledger_as_of
from loanflow.queries.catalog import load_reference_sql
from loanflow.queries.jobs import ledger_version_history
from tests.support import (
    assert_matches_sql,
    count_rows_by_value,
    make_snapshot,
    write_book,
)

CLOSE_DATES_SQL = """
    SELECT unnest(generate_series(
        date_trunc('month', min(loaded_at)) + INTERVAL 9 DAYS,
        max(loaded_at) + INTERVAL 32 DAYS,
        INTERVAL 1 MONTH
    ))::DATE
    FROM raw"""


def compute_ledgers_by_close(book_dir):
    """Yield the close date, ledger entries and last reporting month for each close."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{book_dir}/loan_snapshots.parquet").create_view("raw")
        for (close_date,) in conn.sql(CLOSE_DATES_SQL).fetchall():
            conn.sql(f"FROM raw WHERE loaded_at < DATE '{close_date}'").create_view(
                "loan_snapshots"
            )
            dated_snapshots = conn.sql(load_reference_sql("dated_snapshots"))
            ((last_month,),) = dated_snapshots.aggregate("max(date)").fetchall()
            yield close_date, set(
                conn.sql(load_reference_sql("movement_ledger")).fetchall()
            ), last_month or date.min


def compute_expected_versions(book_dir):
    versions, open_versions, last_closed_month = Counter(), {}, date.min
    for close_date, entries, last_month in [
        *compute_ledgers_by_close(book_dir),
        (None, set(), None),
    ]:
        for entry in open_versions.keys() - entries:
            known_from, is_prior_period = open_versions.pop(entry)
            versions[(*entry, known_from, close_date, is_prior_period)] += 1
        open_versions |= {
            entry: (close_date, entry[0] <= last_closed_month)
            for entry in entries - open_versions.keys()
        }
        last_closed_month = last_month
    return versions


def make_snapshot_for_close(close_month, mth, bal=100, **overrides):
    return make_snapshot(
        mth, bal, loaded_at=datetime(2024, close_month, 9, 23, 59), **overrides
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("book", ["sample_book", "messy_book"])
def test_history_matches_full_recomputation(spark, request, book, tmp_path):
    book_dir = request.getfixturevalue(book)
    assert count_rows_by_value(
        ledger_version_history(spark, book_dir, str(tmp_path))
    ) == compute_expected_versions(book_dir)
    assert_matches_sql(
        read_ledger_as_of(spark, str(tmp_path), date.max), "movement_ledger", book_dir
    )


def test_history_handles_calendar_that_shrinks_empties_and_starts_earlier(
    spark, tmp_path
):
    rows = [
        make_snapshot_for_close(2, 2, cust=9),
        make_snapshot_for_close(3, 2, 1, cust=9),
        make_snapshot_for_close(4, 3, type="rvlv"),
    ]
    rows += [
        make_snapshot_for_close(5, 4, cust=2),
        make_snapshot_for_close(6, 4, 1, cust=2),
        make_snapshot_for_close(7, 5, cust=3, type=None, unit=None),
    ]
    rows += [make_snapshot_for_close(8, 1, cust=4), make_snapshot_for_close(9, 4, 130)]
    rows += [make_snapshot(6, cust=3, loaded_at=datetime(2024, 9, 10))]
    book_dir = write_book(tmp_path / "book", loan_snapshots=rows)
    output_dir = str(tmp_path / "out")
    history_df = ledger_version_history(spark, book_dir, output_dir)
    assert count_rows_by_value(history_df) == compute_expected_versions(book_dir)

    opening_df = history_df.filter("cust = '1_10' AND month = 4 AND m_type = 'op'")
    validity_intervals = count_rows_by_value(
        opening_df, "month(known_from)", "month(known_to)", "prior_period"
    )
    assert set(validity_intervals) == {(5, 6, False), (7, None, False)}
    for close_date, entries, _ in compute_ledgers_by_close(book_dir):
        assert (
            set(count_rows_by_value(read_ledger_as_of(spark, output_dir, close_date)))
            == entries
        )


def test_compares_only_entries_in_revised_months(spark, tmp_path, monkeypatch):
    rows = [make_snapshot_for_close(mth + 1, mth) for mth in (1, 2, 3)]
    rows += [
        make_snapshot_for_close(2, 1, cust=2),
        make_snapshot_for_close(4, 2, 90, cust=2),
        make_snapshot_for_close(4, 3, cust=2),
    ]
    compared_dfs = []
    original_join_runs = versioning._join_runs
    monkeypatch.setattr(
        versioning,
        "_join_runs",
        lambda df: compared_dfs.append(df) or original_join_runs(df),
    )
    book_dir = write_book(tmp_path / "book", loan_snapshots=rows)
    history_df = ledger_version_history(spark, book_dir, str(tmp_path / "out"))
    assert count_rows_by_value(history_df) == compute_expected_versions(book_dir)
    assert set(count_rows_by_value(compared_dfs[-1], "cust", "month")) == {("2_10", 2)}
