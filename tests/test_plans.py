"""Test the physical plan properties that determine whether the jobs scale."""

import re
from pathlib import Path

import pytest

from loanflow.operators import calendar, validation
from loanflow.operators.calendar import compute_period
from loanflow.operators.frames import derive_columns, null_safe_join, summarize
from loanflow.operators.ledger import build_ledger
from loanflow.operators.movements import build_wide_table, with_movements
from loanflow.operators.panel import build_dense_panel
from loanflow.operators.validation import get_accepted_snapshots
from loanflow.plans.intake import validate_snapshots
from loanflow.plans.ledger_run import run_ledger
from loanflow.queries.catalog import all_queries
from loanflow.queries.inputs import read_book_and_period, read_snapshots
from loanflow.reports.disclosures import build_roll_forward
from loanflow.sources import tables, workspace
from loanflow.sources.servicer_files import parse_lines, read_lines
from loanflow.sources.tables import store
from tests.support import SNAPSHOT_CSV_HEADER, assert_matches_sql

JIT_LIMIT = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch, as_if_large, plan_of):
    """Capture the plan of each Parquet write by table name, with all broadcasts disabled."""
    plans, original_write = {}, tables.write_table

    def capture_and_write(rows, path, partition_by=()):
        plans[Path(path).name] = plan_of(rows)
        original_write(rows, path, partition_by)

    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(tables, "write_table", capture_and_write)
    return plans


def count_account_shuffles(plans):
    return len(
        re.findall(
            r"- Exchange hashpartitioning\(cust#\w+, \d", "".join(plans.values())
        )
    )


def test_validation_and_quarantine_share_one_shuffle(
    spark, sample_book, tmp_path, written_plans
):
    validate_snapshots(read_snapshots(spark, sample_book), str(tmp_path))
    assert count_account_shuffles(written_plans) == 1
    assert not any("Join" in plan for plan in written_plans.values())


def test_ledger_job_shuffles_snapshots_by_account_once(
    spark, sample_book, tmp_path, configure, written_plans
):
    # Disable AQE so that the plan shows reused exchanges before execution.
    configure({"spark.sql.adaptive.enabled": "false"})
    run_ledger(spark, f"{sample_book}/loan_snapshots.parquet", str(tmp_path))
    assert count_account_shuffles(written_plans) == 1


def test_skewed_loans_add_no_shuffles_for_other_loans(
    spark, messy_book, tmp_path, configure, monkeypatch, plan_of, written_plans
):
    configure({"spark.sql.adaptive.enabled": "false"})
    limits = {
        "CROWDED_ROWS": 30,
        "SAMPLED_SHARE": 1,
        "MAX_LISTED_LOANS": 1,
        "MAX_LOAN_ROWS": 35,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(validation, name, limit)
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 1000)
    regular_plan, oversized_plan = map(
        plan_of,
        validation.classify_snapshots_by_partitioning(
            read_snapshots(spark, messy_book)
        ),
    )
    assert (
        regular_plan.count("Exchange hashpartitioning"),
        regular_plan.count("SortMergeJoin"),
    ) == (1, 0)
    assert re.search(r"Exchange hashpartitioning\(cust#\w+, unit", oversized_plan)

    written_plans.clear()
    run = run_ledger(spark, f"{messy_book}/loan_snapshots.parquet", str(tmp_path))
    (window_plan,) = (plan for plan in written_plans.values() if "Window" in plan)
    shuffle_inputs = re.findall(
        r"- Exchange hashpartitioning\(cust#\w+, \d.*\n(.*)", window_plan
    )
    assert sum("Aggregate" not in child for child in shuffle_inputs) == 1
    assert "Exchange" not in window_plan.partition("Union")[0]
    assert_matches_sql(run.ledger, "movement_ledger", messy_book)


def test_audit_scans_and_shuffles_entries_once(spark, sample_book, written_plans):
    all_queries()["ledger_audit"](spark, sample_book)
    plan = written_plans["findings"]
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_sum" in plan.partition("Exchange")[2]
    assert "tran_ccy" not in written_plans["sign_off"]


@pytest.mark.parametrize(
    "job",
    [
        "wide_movements",
        "ledger_run_from_csv",
        "monthly_close",
        "unit_move_eliminations",
    ],
)
def test_job_that_materializes_snapshots_skips_period_scan(
    spark, sample_book, monkeypatch, job
):
    monkeypatch.setattr(calendar, "summarize", None)
    assert_matches_sql(all_queries()[job](spark, sample_book), job, sample_book)


def test_ledger_job_does_not_shuffle_entries(
    spark, sample_book, tmp_path, written_plans
):
    run_ledger(spark, f"{sample_book}/loan_snapshots.parquet", str(tmp_path))
    assert "Exchange" not in written_plans["unreconciled"]
    after_explode, before_explode = written_plans["ledger"].split("Generate posexplode")
    assert (after_explode.count("Exchange"), before_explode.count("Exchange")) == (0, 1)
    month_partitions = list(tmp_path.glob("runs/*/ledger/year=*/month=*"))
    assert (
        len(list(tmp_path.glob("runs/*/ledger/*/*/*.parquet")))
        == len(month_partitions)
        > 1
    )


def test_builds_ledger_from_raw_snapshots_with_one_scan_and_one_shuffle(
    spark, sample_book, plan_of
):
    plan = plan_of(build_ledger(*read_book_and_period(spark, sample_book)))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Sort [")) == (
        1,
        1,
        2,
    )
    assert "Join" not in plan and "Python" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_master_data_join_does_not_reshuffle_snapshots(spark, sample_book, plan_of):
    plan = plan_of(all_queries()["regulatory_allowance_return"](spark, sample_book))
    assert len(re.findall(r"Exchange hashpartitioning\([^,]*cust", plan)) == 2


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_book, plan_of):
    plan = plan_of(all_queries()["continuity_breaks"](spark, sample_book), "formatted")
    assert "In(m_type, [cl,op])" in plan
    assert "ctgy" not in re.search("ReadSchema: .*", plan)[0]


def test_top_n_limit_is_applied_before_shuffle(spark, sample_book, plan_of):
    plan = plan_of(all_queries()["top_ecl_movers"](spark, sample_book))
    assert re.search("WindowGroupLimit .* 10, Partial", plan)


def test_generated_methods_stay_below_jit_limit(
    spark, sample_book, tmp_path, configure, plan_of
):
    configure({"spark.sql.adaptive.enabled": "false"})
    snapshots_df, period = read_book_and_period(spark, sample_book)
    (tmp_path / "one.csv").write_text(SNAPSHOT_CSV_HEADER)
    for df in (
        build_wide_table(with_movements(build_dense_panel(snapshots_df, period))),
        build_ledger(snapshots_df, period),
        build_roll_forward(snapshots_df, period, ["unit"]),
        parse_lines(read_lines(spark.read, str(tmp_path))),
    ):
        sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", plan_of(df, "codegen"))
        assert sizes and all(0 < int(size) < JIT_LIMIT for size in sizes), sizes


def test_skewed_loan_is_pre_aggregated(spark, data_dir, tmp_path, plan_of):
    raw_df = read_snapshots(spark, f"{data_dir}/sf0.01")
    skewed_df = store(
        derive_columns(raw_df, cust="if(pmod(hash(gca), 3) = 0, 42, cust)"),
        f"{tmp_path}/skewed",
    )
    plan = plan_of(get_accepted_snapshots(skewed_df), "formatted")
    assert plan.count("Not(EqualTo(cust,42))") == plan.count("/skewed]") == 1
    assert (
        plan_of(
            build_ledger(
                get_accepted_snapshots(skewed_df),
                compute_period(get_accepted_snapshots(raw_df)),
            )
        ).count("Exchange")
        == 1
    )


def test_join_to_group_totals_splits_skewed_partition(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = derive_columns(
        spark.range(100_000), group_id="if(id % 3 = 0, 0, nullif(id, 1))"
    )
    joined_df = null_safe_join(
        skewed_df,
        summarize(skewed_df, ["group_id"], size="count(*)"),
        ["group_id"],
        "inner",
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("rows", "broadcast"), [(10, True), (11, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, monkeypatch, plan_of, rows, broadcast
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 10)
    joined_df = null_safe_join(
        spark.range(100),
        workspace.materialize_lookup(spark.range(rows)),
        ["id"],
        "semi",
    )
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == broadcast


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("value", "broadcast"),
    [
        ("string(NULL)", True),
        ("'x'", True),
        ("space(500)", False),
        ("sequence(1, 500)", False),
    ],
)
def test_lookup_is_broadcast_only_within_byte_limit(
    spark, monkeypatch, plan_of, value, broadcast
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 1000)
    lookup_df = workspace.materialize_lookup(
        derive_columns(spark.range(3), value=value)
    )
    joined_df = null_safe_join(spark.range(100), lookup_df, ["id"], "left")
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == broadcast
