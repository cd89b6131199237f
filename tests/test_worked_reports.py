"""Test reports on small loan books against hand-calculated values, independent of the SQL."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from loanflow.plans.journal import UnbalancedJournalError, export_journals
from loanflow.queries.catalog import all_queries
from loanflow.sources.runs import RunStore
from tests.support import count_rows_by_value, make_snapshot, write_book

MONTH_EXPR = "month(date)"
YEAR_TO_DATE_UNITS = [{"unit": 10, "wof_basis": "ytd"}]

# A loan with 10% ECL coverage repays 200 in January and moves to stage 2, where coverage rises to
# 25%. In February, a write-off of 40 moves it to stage 3.
DETERIORATING_LOAN_SNAPSHOTS = [
    make_snapshot(12, 1000, ecl=-100),
    make_snapshot(13, 800, ecl=-200, stage=2),
    make_snapshot(14, 760, ecl=-300, stage=2, wof=40),
]


@pytest.fixture
def query(spark, tmp_path_factory):
    def run_query(name, rows=(), output=(), **tables):
        book_dir = write_book(
            tmp_path_factory.mktemp("book"), loan_snapshots=rows, **tables
        )
        return all_queries()[name](spark, book_dir, *map(str, output))

    return run_query


def assert_rows(df, columns, *expected):
    assert count_rows_by_value(df, *columns.split()) == Counter(expected)


def rate(day, eur_rate, hour=12):
    return " USD", day, eur_rate, datetime(day.year, day.month, day.day, hour)


def test_category_roll_forward(query):
    rows = [
        *DETERIORATING_LOAN_SNAPSHOTS,
        *(row | {"cust": 2} for row in DETERIORATING_LOAN_SNAPSHOTS),
    ]
    january_df = query("category_roll_forward", rows).filter(
        f"{MONTH_EXPR} = 1 AND bal_type = 'ecl'"
    )
    assert_rows(
        january_df,
        "ctgy m_type amount entries",
        *[(1, "op", -200, 2), (1, "tfr.1.2", 200, 2), (2, "tfr.1.2", -200, 2)],
        *[(2, "m.rd.t", 40, 2), (2, "m.rem.mig", -240, 2), (2, "cl", -400, 2)],
    )


def test_annual_disclosure_note(query):
    note_df = query("annual_disclosure_note", DETERIORATING_LOAN_SNAPSHOTS).filter(
        "bal_type = 'ecl'"
    )
    assert_rows(
        note_df,
        "line_item ctgy_1 ctgy_2 ctgy_3 total",
        ("opening", -100, 0, 0, -100),
        ("repayments", 0, 20, 0, 20),
        ("transfers", 100, -100 + 200, -200, 0),
        ("write_offs", 0, 0, 40, 40),
        ("remeasurement", 0, -120, -140, -260),
        ("closing", 0, 0, -300, -300),
        *(
            (line_item, 0, 0, 0, 0)
            for line_item in ("drawdowns", "methodology", "other", "unexplained")
        ),
    )


def test_regulatory_allowance_return_handles_currency_change(query):
    currency_by_month = {12: "gbp", 13: "eur", 14: " EUR", 15: "usd"}
    rows = [
        make_snapshot(mth, ecl=-mth, ccy=ccy) for mth, ccy in currency_by_month.items()
    ]
    result_df = query("regulatory_allowance_return", rows, loan_accounts=[{"cust": 1}])
    assert_rows(
        result_df,
        f"{MONTH_EXPR} ccy opening credit_risk_changes other_adjustments redenomination closing",
        (1, "eur", -12, -1, 0, 0, -13),
        (2, "eur", -12, -2, 0, 0, -14),
        (3, "eur", -12, -2, 0, 14, 0),
        (3, "usd", 0, -1, 0, -14, -15),
    )


def test_month_end_rates(query):
    january_date = date(2025, 1, 30)
    march_date = date(2025, 3, 3)
    rates = [
        rate(january_date, 3),
        rate(january_date, 2, hour=15),
        rate(date(2025, 1, 31), 0),
        rate(march_date, 4),
    ]
    assert_rows(
        query("month_end_rates", fx_rates=rates),
        f"ccy {MONTH_EXPR} eur_rate age_days",
        *[("usd", 1, 2, 1), ("usd", 2, 2, 29), ("usd", 3, 4, 28)],
    )


def test_euro_roll_forward(query):
    rows = [make_snapshot(12, 1000, ccy="USD"), make_snapshot(13, 800, ccy="usd")]
    rates = [rate(date(2024, 12, 31), 0.9), rate(date(2025, 1, 31), 0.95)]
    assert_rows(
        query("euro_roll_forward", rows, fx_rates=rates),
        f"{MONTH_EXPR} opening_eur movements_eur fx_effect_eur closing_eur",
        *[(12, None, 0, None, 900), (1, 900, -190, 50, 760)],
    )


def test_closing_position_cube(query):
    rows = [
        make_snapshot(1, 100, ecl=-10),
        make_snapshot(1, 300, ecl=-90, cust=2, unit=None),
    ]
    cube_df = query("closing_position_cube", rows)
    assert cube_df.count() == 4 * 2 + 4
    assert_rows(
        cube_df.filter("total_level IN (3, 7)"),
        "total_level unit accounts gca coverage",
        *[(3, 10, 1, 100, 0.1), (3, None, 1, 300, 0.3), (7, None, 2, 400, 0.25)],
    )


def test_stage_change_since_year_start(query):
    rows = [
        make_snapshot(mth, stage=stage)
        for mth, stage in enumerate([1, 2, 1, 2, 2, 1], start=9)
    ]
    assert_rows(
        query("stage_change_since_year_start", rows),
        f"{MONTH_EXPR} ctgy_start changes indicator",
        *[
            (10, 1, 1, "deteriorated"),
            (11, 1, 2, "round_trip"),
            (12, 1, 3, "deteriorated"),
        ],
        *[(1, 2, 0, "unchanged"), (2, 2, 1, "improved")],
    )


def test_account_count_roll_forward(query):
    rows = [make_snapshot(1, cust=cust) for cust in (1, 2, 3)] + [
        make_snapshot(4),
        make_snapshot(4, cust=4),
    ]
    rows += [make_snapshot(2, 0, cust=2), make_snapshot(2, 0, cust=3, wof=100)]
    assert_rows(
        query("account_count_roll_forward", rows),
        f"{MONTH_EXPR} opening first_time returned unreported written_off repaid closing",
        *[(2, 3, 0, 0, 1, 1, 1, 0), (3, 0, 0, 0, 0, 0, 0, 0), (4, 0, 1, 1, 0, 0, 0, 2)],
    )


def test_snapshot_quality_profile(query):
    rows = [make_snapshot(1, ccy="EUR", ecl=-101)] * 2 + [
        make_snapshot(1, stage=None),
        make_snapshot(1, stage=4),
    ]
    profile_df = query("snapshot_quality_profile", rows)
    assert profile_df.count() == 10
    assert_rows(
        profile_df.filter("failed_rows > 0"),
        "check_name total_rows failed_share",
        *[("bad_ccy", 4, 0.5), ("ecl_above_balance", 4, 0.5), ("bad_stage", 4, 0.25)],
    )


def test_unit_submission_status(query):
    loan_counts_by_month = {1: 10, 2: 9, 3: 8, 5: 1}
    rows = [
        make_snapshot(mth, cust=cust)
        for mth, loan_count in loan_counts_by_month.items()
        for cust in range(loan_count)
    ]
    assert_rows(
        query("unit_submission_status", rows),
        f"{MONTH_EXPR} expected vanished status",
        *[(1, 0, 0, "ok"), (2, 10, 1, "ok"), (3, 9, 1, "thin")],
        *[(4, 8, 8, "missing"), (5, 0, 0, "ok")],
    )


def test_reporting_gaps(query):
    rows = [
        make_snapshot(1, 90),
        make_snapshot(2, 1),
        make_snapshot(2, 2),
        make_snapshot(4, None),
        make_snapshot(5),
    ]
    assert_rows(
        query("reporting_gaps", rows),
        "gap_start gap_end months bal_before bal_after",
        (date(2024, 2, 1), date(2024, 3, 1), 2, 90, 0),
    )


def test_unit_moves_and_eliminations(query, spark, tmp_path):
    rows = [
        make_snapshot(1, 100),
        make_snapshot(2, 90, unit=20),
        make_snapshot(3, 90, unit=5),
    ]
    rows += [
        make_snapshot(1, cust=2),
        make_snapshot(2, cust=2, unit=20),
        make_snapshot(2, cust=2, unit=30),
    ]
    rows += [make_snapshot(1, cust=3), make_snapshot(3, cust=3, unit=20)]
    assert_rows(
        query("unit_moves", rows),
        "cust from_unit to_unit gca_out gca_in",
        *[
            (1, 10, 20, 100, 90),
            (1, 20, 5, 90, 90),
            (2, 10, 20, 100, 100),
            (2, 10, 30, 100, 100),
        ],
    )
    assert_rows(
        query("unit_move_eliminations", rows, [tmp_path]),
        f"cust first_unit {MONTH_EXPR} m_type elimination",
        *[
            (1, 10, 2, "m.rd.t.f", 100),
            (1, 10, 2, "m.dd.t", -90),
            (1, 10, 2, "m.rd.t", -10),
        ],
        *[(1, 10, 3, "m.rd.t.f", 90), (1, 10, 3, "m.dd.t", -90)],
    )
    ambiguous_moves_df = (
        RunStore(spark, str(tmp_path)).current().read("ambiguous_moves")
    )
    assert_rows(ambiguous_moves_df, "cust to_unit", (2, 20), (2, 30))


@pytest.mark.parametrize(
    ("bal", "fault", "repair", "causes", "left"),
    [
        (100, {"wof": 7}, {"wof": 0}, ("write_off_on_unchanged_balance", None), []),
        (
            100,
            {"bal": 60, "type": "TERM"},
            {"type": "term"},
            ("unknown_type", None),
            [],
        ),
        (100, {"ecl": -3, "type": None}, {"type": "term"}, (None, "unknown_type"), []),
        (
            0,
            {"pryr": 5, "type": "TERM"},
            {"pryr": 0},
            (None, "movement_on_empty_account"),
            [],
        ),
        (
            100,
            {"wof": 7, "type": None},
            {"type": "term"},
            ("write_off_on_unchanged_balance", "unknown_type"),
            [("write_off_on_unchanged_balance", None)],
        ),
    ],
)
def test_fixing_root_cause_clears_reconciliation_gap(
    query, bal, fault, repair, causes, left
):
    for overrides, expected in ((fault, [causes]), (fault | repair, left)):
        rows = [make_snapshot(1, bal, type=None), make_snapshot(2, bal) | overrides]
        assert_rows(
            query("reconciliation_gaps", rows), "gca_cause ecl_cause", *expected
        )


def test_monthly_write_offs_and_ledger_entries(query, tmp_path):
    ytd_write_offs = {9: 10, 10: None, 12: 25, 13: 4, 14: 3}
    rows = [make_snapshot(mth, wof=wof) for mth, wof in ytd_write_offs.items()]
    assert_rows(
        query("monthly_write_offs", rows, reporting_units=YEAR_TO_DATE_UNITS),
        f"{MONTH_EXPR} wof_month",
        *[(9, 10), (10, 0), (12, 15), (1, 4), (2, -1)],
    )
    ledger_df = query(
        "ledger_with_monthly_write_offs",
        rows,
        [tmp_path],
        reporting_units=YEAR_TO_DATE_UNITS,
    )
    write_offs_df = ledger_df.filter("m_type = 'm.wof' AND bal_type = 'ecl'")
    assert_rows(write_offs_df, "month tran_ccy", (9, 10), (12, 15), (1, 4), (2, -1))
    written_tables = {
        marker.parent.name for marker in tmp_path.glob("runs/*/*/_SUCCESS")
    }
    assert {
        "ledger",
        "ledger_csv",
        "rejected_snapshots",
        "unreconciled",
    } <= written_tables


def test_write_off_reconciliation(query):
    rows = [make_snapshot(mth, wof=10) for mth in (1, 2, 3)]
    approval_specs = [(1, 1, 4), (1, 1, 4), (2, 1, 6), (3, 2, 9), (4, 4, 5)]
    approvals = [
        (approval_id, datetime(2024, mth, 9), 1, 10, amount)
        for approval_id, mth, amount in approval_specs
    ]
    assert_rows(
        query("write_off_tie_out", rows, write_off_approvals=approvals),
        f"{MONTH_EXPR} booked approved approvals status",
        *[(1, 10, 10, 2, "matched"), (2, 10, 9, 1, "amount_differs")],
        *[(3, 10, 0, 0, "not_approved"), (4, 0, 5, 1, "not_booked")],
    )


def test_reported_versus_final(query):
    before_cutoff, after_cutoff = (
        {"loaded_at": datetime(2024, 2, day)} for day in (9, 10)
    )
    rows = [
        make_snapshot(1, 100, **before_cutoff),
        make_snapshot(1, 101, **after_cutoff),
    ]
    rows += [
        make_snapshot(1, 20, cust=2, **before_cutoff),
        make_snapshot(1, 3, cust=3, **after_cutoff),
    ]
    assert_rows(
        query("reported_versus_final", rows),
        "reported_accounts final_accounts reported_gca final_gca",
        (2, 2, 120, 23),
    )


def test_cost_of_risk(query):
    rows = [make_snapshot(mth, 1000, ecl=-2 * mth) for mth in range(1, 14)]
    assert_rows(
        query("cost_of_risk", [*rows, make_snapshot(1, cust=2, ccy="usd")]).filter(
            "months > 10"
        ),
        "ccy months charge gca charge_12m cost_of_risk",
        *[("eur", 11, 2, 1000, 22, None), ("eur", 12, 2, 1000, 24, 0.024)],
        *[("usd", 11, 0, 0, 0, None), ("usd", 12, 0, 0, 0, None)],
    )


def test_migration_matrix(query):
    rows = [
        *DETERIORATING_LOAN_SNAPSHOTS[:2],
        *(make_snapshot(12, cust=cust) for cust in (2, 3, 4)),
        make_snapshot(13, cust=2),
    ]
    assert_rows(
        query("migration_matrix", rows),
        "ctgy_op ctgy_cl accounts exits gca_op gca_transferred ecl_transferred share",
        *[(1, 1, 3, 2, 300, 0, 0, 0.75), (1, 2, 1, 0, 1000, 1000, -100, 0.25)],
    )


def test_top_ecl_movers(query):
    rows = [
        *DETERIORATING_LOAN_SNAPSHOTS[:2],
        make_snapshot(12, cust=2, ecl=-50),
        make_snapshot(13, 20, cust=2, ecl=-11),
    ]
    rows += [
        make_snapshot(mth, cust=cust, ecl=-mth)
        for cust in range(3, 13)
        for mth in (12, 13)
    ]
    assert_rows(
        query("top_ecl_movers", rows).filter("place NOT BETWEEN 4 AND 9"),
        "place cust ecl_change driver driver_amount",
        *[(1, "1_10", -100, "migration", -120), (2, "2_10", 39, "flows", 40)],
        *[(3, "10_10", -1, "remeasurement", -1), (10, "7_10", -1, "remeasurement", -1)],
    )


def test_account_history(query):
    rows = [
        make_snapshot(1),
        make_snapshot(2),
        make_snapshot(3, stage=2),
        make_snapshot(5, stage=2),
    ]
    assert_rows(
        query("account_history", rows),
        "version_no month(valid_from) month(valid_to) months ctgy_cl",
        *[(1, 1, 3, 2, 1), (2, 3, 4, 1, 2), (3, 5, None, 1, 2)],
    )


def test_cure_and_relapse(query):
    stage_by_month = {1: 3, 3: 2, 15: 3, 16: 1, 29: 3, 30: 2}
    assert_rows(
        query(
            "cure_and_relapse",
            [make_snapshot(mth, stage=stage) for mth, stage in stage_by_month.items()],
        ),
        "cure_date months_impaired relapse_date outcome",
        (date(2024, 3, 1), 2, date(2025, 3, 1), "relapsed"),
        (date(2025, 4, 1), 1, date(2026, 5, 1), "held"),
        (date(2026, 6, 1), 1, None, "too_recent"),
    )


def test_vintage_impairment_curves(query):
    rows = [
        make_snapshot(1, cust=9),
        make_snapshot(2, cust=8, stage=3),
        make_snapshot(2, cust=2),
    ]
    rows += [make_snapshot(2), make_snapshot(3, stage=3), make_snapshot(4)]
    assert_rows(
        query("vintage_impairment_curves", rows),
        "month(cohort) age_months accounts impaired_share",
        *[(2, 0, 2, 0), (2, 1, 2, 0.5), (2, 2, 2, 0.5)],
    )


def test_allowance_backtest(query):
    rows = [
        make_snapshot(1, ecl=-30),
        make_snapshot(13, 0, wof=10),
        make_snapshot(14, 0, wof=99),
    ]
    assert_rows(
        query("allowance_backtest", [*rows, make_snapshot(1, cust=2, ecl=-10)]),
        "accounts accounts_with_loss allowance written_off used_share",
        (2, 1, 40, 10, 0.25),
    )


def test_borrower_concentration(query):
    rows = [make_snapshot(1, 20 if cust < 2 else 5, cust=cust) for cust in range(14)]
    accounts = [{"cust": 0, "borrower_id": 5}, {"cust": 1, "borrower_id": 5}]
    row = query("borrower_concentration", rows, loan_accounts=accounts).first()
    assert (row.borrowers, row.gca, row.borrowers_for_half) == (13, 100, 3)
    assert (row.top10_share, row.herfindahl) == pytest.approx(
        (0.85, 0.4**2 + 12 * 0.05**2)
    )


def test_revolver_gross_versus_net(query):
    rows = [
        make_snapshot(mth, bal, type="rvlv")
        for mth, bal in enumerate([100, 150, 80, 90], start=1)
    ]
    assert_rows(
        query("revolver_gross_versus_net", rows),
        "gross_drawn gross_repaid booked_drawn booked_repaid",
        (50 + 10, -70, 0, -10),
    )


def test_impairment_term_structure(query):
    # Of four loans in category 1, two remain there, one becomes impaired and one is repaid.
    rows = [make_snapshot(1, cust=cust) for cust in range(4)]
    rows += [
        make_snapshot(2, cust=0),
        make_snapshot(2, cust=1),
        make_snapshot(2, cust=2, stage=3),
    ]
    curves_df = query("impairment_term_structure", rows)
    assert curves_df.count() == 360
    assert_rows(
        curves_df.filter("p_impaired > 0 AND horizon <= 3"),
        "type ctgy_start horizon p_impaired p_repaid",
        *(
            ("term", 1, horizon, probability, probability)
            for horizon, probability in enumerate([0.25, 0.375, 0.4375], start=1)
        ),
    )


def test_movement_journal(query, tmp_path):
    journal_df = query("movement_journal", DETERIORATING_LOAN_SNAPSHOTS, [tmp_path])
    assert_rows(
        journal_df.filter(f"{MONTH_EXPR} = 1"),
        "gl_account ctgy debit credit postings",
        *[
            ("loans", 1, 0, 1000, 1),
            ("loans", 2, 1000, 200, 2),
            ("settlement", 2, 200, 0, 1),
        ],
        *[("allowance", 1, 100, 0, 1), ("allowance", 2, 20, 100 + 120, 3)],
        ("impairment_charge", 2, 120, 20, 2),
    )
    csv_files = sorted(tmp_path.glob("runs/*/journals_csv/*/*.csv"))
    assert [path.parent.name for path in csv_files] == [
        "month=2025-01",
        "month=2025-02",
    ]
    assert csv_files[0].read_text().startswith(",".join(journal_df.columns))

    unbalanced_df = journal_df.withColumn("debit", journal_df.debit + Decimal(1))
    with pytest.raises(UnbalancedJournalError):
        export_journals(unbalanced_df, f"{tmp_path}/refused")
    assert not list(tmp_path.glob("refused/**/journals_csv"))


def test_ledger_audit(query, spark, tmp_path):
    def make_entry(month, m_type, amount, ctgy=1):
        return (
            date(2021, month, 1),
            2021,
            month,
            "1_10",
            1,
            1,
            ctgy,
            "gca",
            m_type,
            amount,
        )

    entries = [make_entry(1, "cl", 5), make_entry(2, "op", 5), make_entry(2, "cl", 5)]
    entries += [
        make_entry(4, "m.oth", 0),
        make_entry(4, "m.oth", None),
        make_entry(4, "tfr.1.2", 3, ctgy=2),
    ]
    audit_df = query("ledger_audit", output=[tmp_path], ledger_archive=entries)
    assert audit_df.count() == 4 * 6
    assert_rows(
        audit_df.filter("NOT passed"),
        f"{MONTH_EXPR} check_name findings accounts",
        *[(3, "continuity", 1, 1), (4, "duplicate", 1, 1), (4, "amount", 2, 1)],
        *[
            (4, "booking", 1, 1),
            (4, "transfer_legs", 1, 1),
            (4, "category_proof", 1, 1),
        ],
    )
    assert RunStore(spark, str(tmp_path)).current().read("findings").count() == 7
