"""End-to-end CLI tests, from argument parsing to written output."""

from pathlib import Path

import pytest

from loanflow import cli
from tests.support import (
    SNAPSHOT_CSV_HEADER,
    get_file_mtimes,
    count_rows_by_value,
    make_snapshot,
    write_rows,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_builds_ledger_from_parquet_and_csv(run, tmp_path):
    write_rows(
        tmp_path / "raw.parquet",
        "loan_snapshots",
        [make_snapshot(1), make_snapshot(2, 60)],
    )
    assert "4 entries" in run("ledger", tmp_path / "raw.parquet", tmp_path / "a")

    (tmp_path / "files").mkdir()
    (tmp_path / "files/one.csv").write_text(
        f"{SNAPSHOT_CSV_HEADER}\n1,2024,1,10,eur,term,1,N,5,5,-1,NA,NA,NA\n"
    )
    assert "6 entries" in run(
        "ledger-from-csv", tmp_path / "files", tmp_path / "b", "--copies", 3
    )


def test_ledger_passes_through_columns_and_converts_ytd_write_offs(
    spark, run, tmp_path
):
    raw_path = tmp_path / "raw.parquet"
    units_path = tmp_path / "units.parquet"
    output_dir = tmp_path / "out"
    rows = [
        make_snapshot(1),
        make_snapshot(2, 90, wof=10),
        make_snapshot(3, 85, wof=15),
    ]
    write_rows(raw_path, "loan_snapshots", rows)
    write_rows(units_path, "reporting_units", [{"unit": 10, "wof_basis": "ytd"}])
    run("ledger", raw_path, output_dir, "--carry", "ccy", "unit", "--units", units_path)
    output_dir = run("current", output_dir).strip()
    parquet_df = spark.read.parquet(f"{output_dir}/ledger")
    for ledger_df in (
        parquet_df,
        spark.read.csv(f"{output_dir}/ledger_csv", header=True, inferSchema=True),
    ):
        write_offs_df = ledger_df.filter("bal_type = 'gca' AND m_type = 'm.wof'")
        actual = count_rows_by_value(write_offs_df, "ccy", "unit", "tran_ccy")
        assert actual == {("eur", 10, -10): 1, ("eur", 10, -5): 1}


def test_audits_parquet_and_csv_ledgers_without_modifying_them(run, tmp_path):
    write_rows(
        tmp_path / "raw.parquet",
        "loan_snapshots",
        [make_snapshot(1), make_snapshot(2, wof=7)],
    )
    run("ledger", tmp_path / "raw.parquet", tmp_path / "out", "--carry", "ccy")
    mtimes_before = get_file_mtimes(tmp_path / "out")
    for table in ("ledger", "ledger_csv"):
        report = run("audit", tmp_path / "out" / table, tmp_path / "audit").splitlines()
        assert len(report) == 6
        assert [line for line in report if ": 0" not in line] == [
            "category_proof: 1 findings"
        ]
    assert get_file_mtimes(tmp_path / "out") == mtimes_before

    run("audit", tmp_path / "out/ledger", tmp_path / "audit", "--fail-on", "blocking")
    with pytest.raises(SystemExit, match="fails category_proof"):
        run("audit", tmp_path / "out/ledger", tmp_path / "audit", "--fail-on", "any")


def test_rejected_or_corrupt_release_exits_with_error(run, tmp_path):
    write_rows(
        tmp_path / "raw.parquet",
        "loan_snapshots",
        [make_snapshot(1), make_snapshot(2, 60)],
    )
    assert (
        run("history", tmp_path / "raw.parquet", tmp_path / "history") == "4 versions\n"
    )
    for as_of, entry_count in (("2024-01-09", 0), ("2024-01-10", 4)):
        assert (
            run("as-known", tmp_path / "history", tmp_path / as_of, as_of)
            == f"{entry_count} entries\n"
        )

    run(
        "release",
        tmp_path / "2024-01-10/ledger",
        tmp_path / "store",
        "--candidate",
        "january",
    )
    with pytest.raises(SystemExit, match="is empty"):
        run("release", tmp_path / "2024-01-09/ledger", tmp_path / "store")
    assert run("verify", tmp_path / "store/releases").count("intact") == 3
    next(
        Path(run("current", tmp_path / "store/releases").strip()).rglob("*.csv")
    ).unlink()
    with pytest.raises(SystemExit, match="is damaged"):
        run("verify", tmp_path / "store/releases")


@pytest.mark.parametrize(
    ("last_column", "problem"),
    [
        ("amount", "tran_ccy is missing"),
        ("tran_ccy", "tran_ccy is string, expected decimal"),
    ],
)
def test_audit_reports_column_on_schema_mismatch(run, tmp_path, last_column, problem):
    header = f"date,year,month,cust,ctgy_op,ctgy_cl,ctgy,bal_type,m_type,{last_column}"
    (tmp_path / "ledger.csv").write_text(
        f"{header}\n2024-01-01,2024,1,1_1,NA,1,1,gca,cl,ten\n"
    )
    with pytest.raises(SystemExit, match=problem):
        run("audit", tmp_path / "ledger.csv", tmp_path / "audit")


def test_close_backfill_and_restate_run_on_validated_snapshots(run, tmp_path):
    raw_path = tmp_path / "raw.parquet"
    book_dir = tmp_path / "book"
    corrections_path = tmp_path / "feed.parquet"
    write_rows(
        raw_path,
        "loan_snapshots",
        [make_snapshot(12), make_snapshot(13), make_snapshot(13, cust=None)],
    )
    assert run("validate", raw_path, book_dir) == "2 snapshots accepted, 1 rejected\n"

    with pytest.raises(SystemExit, match="close 2024-12 before 2025-01"):
        run("close", book_dir, tmp_path / "close", "2025-01")
    assert "2025-01" in run(
        "close", book_dir, tmp_path / "close", "2024-12", "--through", "2025-01"
    )
    assert "[2025]" in run("backfill", book_dir, tmp_path / "years", "--years", 2025)

    correction_fields = {
        "correction_id": 1,
        "issued_at": make_snapshot(1)["loaded_at"],
        "change_kind": "upsert",
    }
    write_rows(
        corrections_path,
        "snapshot_corrections",
        [make_snapshot(13, 90, **correction_fields)],
    )
    assert run("restate", book_dir, corrections_path, tmp_path / "restated").startswith(
        "2 adjusting"
    )


def test_stream_command_writes_output(run, tmp_path):
    write_rows(tmp_path / "in/1.parquet", "loan_snapshots", [make_snapshot(1)])
    run("stream", "arrivals", tmp_path / "in", tmp_path / "out")
    assert list(tmp_path.glob("out/deliveries/**/*.parquet"))


def test_lists_and_runs_catalog_query(run, sample_book, tmp_path):
    assert "reporting_calendar" in run("list")
    assert run("query", "reporting_calendar", sample_book, tmp_path) == "37 rows\n"
