"""Test that large loan books use more tasks and compressed output without changing results."""

import re

import pytest

from loanflow.operators import panel, sizing
from loanflow.plans.ledger_run import run_ledger
from loanflow.queries.catalog import all_queries, has_reference_sql
from loanflow.sources import tables
from tests.support import assert_matches_sql, make_snapshot, write_book

LOANS, MONTHS, ROWS_PER_TASK = 6, 24, 20
BY_LOAN, BY_ACCOUNT = r"cust#\w+", r"cust#\w+, unit#\w+"


@pytest.fixture
def large_book(tmp_path, monkeypatch, configure):
    """Write a loan book in which each year is too large for the session's two shuffle partitions."""
    configure({sizing.SHUFFLE_PARTITIONS_KEY: "2"})
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(tables, "MAX_PLAIN_CSV_ROWS", LOANS * MONTHS)
    rows = [
        make_snapshot(
            mth,
            10 * (MONTHS - mth + cust),
            cust=cust,
            ecl=-mth,
            stage=1 + (mth + cust) % 3,
        )
        for cust in range(LOANS)
        for mth in range(1, MONTHS + 1)
    ]
    return write_book(tmp_path / "book", loan_snapshots=rows)


def test_sized_for_restores_session_config_on_exit(spark):
    original_conf = spark.conf.getAll
    with sizing.sized_for(spark, 1000 * sizing.ROWS_PER_TASK):
        assert int(spark.conf.get(sizing.SHUFFLE_PARTITIONS_KEY)) >= 1000
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "query",
    [
        "movement_ledger",
        "ledger_with_monthly_write_offs",
        "sorted_ledger_export",
    ],
)
def test_large_ledger_output_is_compressed(spark, large_book, tmp_path, query):
    result_df = all_queries()[query](spark, large_book, str(tmp_path / "out"))
    assert_matches_sql(result_df, query, large_book)
    file_names = [path.name for path in tmp_path.glob("out/**/part-*")]
    assert file_names and all(
        name.endswith((".csv.gz", ".zstd.parquet")) for name in file_names
    )


@pytest.mark.parametrize(
    "query", ["ledger_with_monthly_write_offs", "ledger_run_from_csv"]
)
def test_large_ledger_is_built_per_year_without_shuffle(
    spark, messy_book, tmp_path, monkeypatch, capsys, query
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    original_write_table = tables.write_table

    def explain_and_write(df, path, *args, **options):
        if path.endswith("/ledger"):
            df.explain()
        original_write_table(df, path, *args, **options)

    monkeypatch.setattr(tables, "write_table", explain_and_write)
    result_df = all_queries()[query](spark, messy_book, str(tmp_path))
    plan = capsys.readouterr().out
    assert "Generate posexplode" in plan and "Exchange" not in plan
    assert_matches_sql(result_df, query, messy_book)

    part_files = tmp_path.glob("runs/*/ledger/year=*/month=*/part-*")
    task_ids, years = zip(
        *{(path.name.split("-")[1], path.parts[-3]) for path in part_files}, strict=True
    )
    assert len(set(task_ids)) == len(task_ids) and len(set(years)) > 1


def test_large_book_with_all_rows_rejected_produces_empty_ledger(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1)
    book_dir = write_book(
        tmp_path / "book", loan_snapshots=[make_snapshot(1, bal) for bal in range(6)]
    )
    run = run_ledger(
        spark, tables.source_path(book_dir, "loan_snapshots"), str(tmp_path / "out")
    )
    assert (run.ledger.count(), run.rejected.count()) == (0, 6)


@pytest.mark.parametrize(
    ("query", "key"),
    [
        ("monthly_close", BY_ACCOUNT),
        ("wide_movements", BY_ACCOUNT),
        ("top_ecl_movers", BY_LOAN),
        ("stage_change_since_year_start", BY_LOAN),
        ("final_repayment_model", BY_LOAN),
        ("ledger_restatement", BY_ACCOUNT),
        ("borrower_concentration", r".*lone_loan#\w+"),
        ("accepted_snapshots", BY_LOAN),
        ("regulatory_allowance_return", BY_LOAN),
        ("impairment_model", BY_LOAN),
        ("account_count_roll_forward", BY_LOAN),
        ("ledger_by_financial_year", BY_ACCOUNT),
    ],
)
def test_shuffle_partitions_scale_with_book_size(
    spark, large_book, monkeypatch, capsys, query, key
):
    for module, name in ((tables, "_replacing"), (panel, "checkpoint")):
        step = getattr(module, name)
        monkeypatch.setattr(
            module, name, lambda df, step=step: df.explain() or step(df)
        )
    result_df = all_queries()[query](spark, large_book)
    result_df.explain()
    partition_counts = re.findall(
        rf"Exchange hashpartitioning\({key}, (\d+)\)", capsys.readouterr().out
    )
    assert int(partition_counts[0]) >= LOANS * 12 / ROWS_PER_TASK
    if has_reference_sql(query):
        assert_matches_sql(result_df, query, large_book)
