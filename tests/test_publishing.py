"""Test that job outputs are published atomically, survive interrupted reruns and are verifiable."""

import gzip
import json
import shutil
from datetime import date
from pathlib import Path

import pytest
from loanflow.plans.intake import read_validated_book, validate_snapshots
from loanflow.plans.journal import UnbalancedJournalError, export_journals
from loanflow.plans.ledger_run import run_ledger
from loanflow.queries.catalog import all_queries
from loanflow.schemas import ENTRY_TOTAL_TYPE
from loanflow.sources import tables
from loanflow.sources.runs import COMMIT_FILE, NoPublishedRunError, RunStore
from tests.support import (
    SNAPSHOT_CSV_HEADER,
    assert_matches_sql,
    get_file_mtimes,
    make_dataframe,
    count_rows_by_value,
    make_snapshot,
    stopping_in_run,
    write_book,
    write_rows,
)

JOURNAL_LINE_SCHEMA = {
    "unit": "bigint",
    "ccy": "string",
    "date": "date",
    "postings": "bigint",
}
JOURNAL_LINE_SCHEMA |= {"debit": ENTRY_TOTAL_TYPE, "credit": ENTRY_TOTAL_TYPE}


def write_ledger(path, closing, opening=None, unexplained_movement=0):
    """Write a two-month ledger.

    An `opening` that differs from `closing` causes a continuity break, and a nonzero
    `unexplained_movement` causes a warning.
    """
    opening = opening or closing
    amounts = [
        (1, "cl", closing),
        (2, "op", opening),
        (2, "cl", opening + unexplained_movement),
    ]
    rows = [
        (date(2021, month, 1), 2021, month, "1_1", 1, 1, 1, "gca", m_type, amount)
        for month, m_type, amount in amounts
    ]
    write_rows(path, "ledger_archive", rows)
    return str(path)


def make_journal(spark, amount, credit=None):
    days = [date(2025, 1, 1), date(2025, 2, 1)]
    currencies = ["eur", "", "NA", None, 'a,"\nb']
    rows = [
        (1, ccy, day, 2, amount, credit or amount) for day in days for ccy in currencies
    ]
    return make_dataframe(spark, JOURNAL_LINE_SCHEMA, rows)


def test_rerun_interrupted_at_any_write_preserves_previous_outputs(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    run_store = RunStore(spark, str(tmp_path / "out"))
    for name, bal in (("old", 100), ("new", 70)):
        rows = [make_snapshot(1, bal), make_snapshot(1, bal, cust=None)]
        write_rows(tmp_path / name, "loan_snapshots", rows)
    run_ledger(spark, str(tmp_path / "old"), output_dir)
    committed_run = run_store.current()
    original_mtimes = get_file_mtimes(output_dir)

    for failure_point in [*committed_run.outputs, COMMIT_FILE]:
        with stopping_in_run(failure_point):
            run_ledger(spark, str(tmp_path / "new"), output_dir)
        assert run_store.current() == committed_run
    assert (
        original_mtimes.items() <= get_file_mtimes(output_dir).items()
        and committed_run.verify() == {}
    )

    run_ledger(spark, str(tmp_path / "new"), output_dir)
    amount_columns = {
        "ledger": "tran_ccy",
        "ledger_csv": "tran_ccy",
        "rejected_snapshots": "bal",
    }
    for run, bal in ((committed_run, 100), (run_store.current(), 70)):
        assert all(
            count_rows_by_value(run.read(name), amount_columns[name]) == {(bal,): 1}
            for name in amount_columns
        )


@pytest.mark.parametrize(
    ("job", "outputs"),
    [
        ("wide_movements", "snapshots rejected_snapshots wide_movements"),
        ("sorted_ledger_export", "sorted_ledger"),
        ("unit_move_eliminations", "ambiguous_moves eliminations"),
        ("snapshot_csv_load", "lines"),
        ("rejected_snapshots", "rejected_snapshots"),
        ("replicated_book", "replicated_book"),
        (
            "ledger_run_from_csv",
            "lines snapshots rejected_snapshots ledger ledger_csv continuity_breaks",
        ),
    ],
)
def test_job_commits_tables_atomically(spark, tmp_path, job, outputs):
    rows = [
        make_snapshot(1),
        make_snapshot(2, 90, unit=20),
        make_snapshot(2, cust=None),
    ]
    csv_lines = [
        SNAPSHOT_CSV_HEADER,
        "1,2024,1,10,eur,term,1,N,5,5,-1,NA,NA,NA",
        "too,short",
    ]
    line_rows = [
        {"file_name": "a.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(csv_lines, 1)
    ]
    book_dir = write_book(
        tmp_path / "book", loan_snapshots=rows, snapshot_lines=line_rows
    )
    output_dir = str(tmp_path / "out")
    run_store = RunStore(spark, str(tmp_path / "out"))
    result_df = all_queries()[job](spark, book_dir, output_dir)
    committed_run = run_store.current()
    assert list(committed_run.outputs) == outputs.split()

    with stopping_in_run(outputs.split()[-1]):
        all_queries()[job](spark, book_dir, output_dir)
    assert run_store.current() == committed_run and committed_run.verify() == {}
    assert_matches_sql(result_df, job, book_dir)


def test_downstream_jobs_never_read_partially_validated_book(spark, tmp_path):
    output_dir = str(tmp_path / "valid")

    def run_validation(bal):
        write_rows(tmp_path / f"raw{bal}", "loan_snapshots", [make_snapshot(1, bal)])
        validate_snapshots(
            spark.read.parquet(f"{tmp_path}/raw{bal}"), output_dir, by_month=True
        )

    with stopping_in_run("rejected_snapshots"):
        run_validation(10)
    with pytest.raises(NoPublishedRunError):
        read_validated_book(spark, output_dir)

    run_validation(20)
    with stopping_in_run("snapshots"):
        run_validation(30)
    previous_book_df = read_validated_book(spark, output_dir)
    run_validation(40)
    assert count_rows_by_value(previous_book_df, "bal") == {(20,): 1}
    assert count_rows_by_value(read_validated_book(spark, output_dir), "bal") == {
        (40,): 1
    }
    assert RunStore(spark, output_dir).current().verify() == {}


def test_rejected_export_preserves_previous_journals_and_csv(spark, tmp_path):
    export_journals(make_journal(spark, 5), str(tmp_path))
    with pytest.raises(UnbalancedJournalError):
        export_journals(make_journal(spark, 6, credit=7), str(tmp_path))
    current_run = RunStore(spark, str(tmp_path)).current()
    assert count_rows_by_value(current_run.read("journals"), "debit") == {(5,): 10}
    assert current_run.outputs["journals_csv"]["totals"]["debit"] == "50.0000"
    assert current_run.verify() == {}


def test_verify_detects_missing_truncated_modified_and_stale_files(spark, tmp_path):
    for amount in (5, 6):
        export_journals(make_journal(spark, amount), str(tmp_path))
    current_run, previous_run = RunStore(spark, str(tmp_path)).committed()
    january_glob = "journals_csv/month=2025-01/*.csv"
    csv_file, stale_file = (
        next(Path(run.folder).glob(january_glob)) for run in (current_run, previous_run)
    )
    text = csv_file.read_text()
    # The local file system would detect corruption with its own checksums; most others have none.
    csv_file.with_name(f".{csv_file.name}.crc").unlink()
    corruptions = {
        "rows is 5, expected 10": csv_file.unlink,
        "unreadable": lambda: csv_file.write_text(text.replace("2025-01-01", "20", 1)),
        "rows is 6": lambda: csv_file.write_text("".join(text.splitlines(True)[:2])),
        "checksum": lambda: csv_file.write_text(text.replace("eur", "usd")),
        "debit is 55.0000, expected 60.0000": lambda: shutil.copy(stale_file, csv_file),
    }
    for expected_error, corrupt_file in corruptions.items():
        corrupt_file()
        ((table, error),) = current_run.verify().items()
        assert table == "journals_csv" and expected_error in error
