"""Test accounting rules against hand-calculated examples and invariants of any loan book."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from loanflow.operators.calendar import compute_period
from loanflow.operators.ledger import build_ledger_entries
from loanflow.operators.movements import MOVEMENT_COLUMNS, with_movements
from loanflow.operators.panel import build_dense_panel, build_reported_panel
from loanflow.queries.catalog import all_queries
from tests.support import (
    assert_matches_sql,
    count_rows_by_value,
    make_snapshot,
    snapshots,
    write_book,
)

# Each example holds an account's snapshots and expected March movements. Omitted movements are 0.
EXAMPLES = {
    "term loan repaid in part": (
        [
            make_snapshot(2, 1000, gca=990, ecl=-30),
            make_snapshot(3, 800, gca=793, ecl=-20),
        ],
        {"gca_m_rd_t": -200, "gca_m_oth": 3, "ecl_m_rd_t": 6, "ecl_m_rem": 4},
    ),
    "unreported month repays the loan": (
        [make_snapshot(2, 1000, gca=990, ecl=-34), make_snapshot(4, 900)],
        {"gca_m_rd_t_f": -1000, "gca_m_oth": 10, "ecl_m_rd_t_f": 30, "ecl_m_rem": 4},
    ),
    "impaired purchase is drawn in category 1 and then transferred": (
        [make_snapshot(3, 600, ecl=-240, stage=3, poci="Y")],
        {
            "gca_m_dd_t": 600,
            "gca_m_tfr_i": 600,
            "ecl_m_dd_t": -240,
            "ecl_m_tfr_i": -240,
        },
    ),
    "deterioration while repaying transfers only the opening": (
        [make_snapshot(2, 500, ecl=-10), make_snapshot(3, 400, ecl=-90, stage=2)],
        {"gca_m_rd_t": -100, "gca_m_tfr_i": 500}
        | {"ecl_m_rd_t": 2, "ecl_m_rem_mig": -82, "ecl_m_tfr_i": -10},
    ),
    "improvement while repaying transfers what is left": (
        [
            make_snapshot(2, 2000, ecl=-450, stage=3),
            make_snapshot(3, 1500, ecl=-100, stage=2),
        ],
        {"gca_m_rd_t": -500, "gca_m_tfr_i": 1500}
        | {"ecl_m_rd_t": 110, "ecl_m_rem_mig": 240, "ecl_m_tfr_i": -340},
    ),
    "revolver crosses its base balance": (
        [make_snapshot(1, 100, type="rvlv"), make_snapshot(2, 70, type=None, ecl=-7)]
        + [make_snapshot(3, 150, type=None, ecl=-15)],
        {"gca_m_dd_r": 50, "gca_m_rd_r": 30, "ecl_m_dd_r": -5, "ecl_m_rd_r": -3},
    ),
    "write-off above the fall in balance makes the repayment positive": (
        [
            make_snapshot(2, 900, ecl=-450, stage=3),
            make_snapshot(3, 850, ecl=-100, wof=300, stage=None),
        ],
        {"gca_m_rd_t": 250, "gca_m_wof": -300}
        | {"ecl_m_rd_t": -125, "ecl_m_wof": 300, "ecl_m_rem": 175},
    ),
    "write-off on an unchanged term balance leaves a gap": (
        [
            make_snapshot(2, 900, ecl=-450, stage=3),
            make_snapshot(3, 900, ecl=-450, wof=60, stage=3),
        ],
        {"gca_m_wof": -60, "gca_ch": -60, "ecl_m_wof": 60, "ecl_m_rem": -60},
    ),
    "method change in category 1 uses the twelve-month figure": (
        [make_snapshot(2, ecl=-6), make_snapshot(3, ecl=-9, pryr=7, prlt=20)],
        {"ecl_m_prm": -2, "ecl_m_rem": -1},
    ),
    "method change elsewhere uses the lifetime figure": (
        [
            make_snapshot(2, ecl=-6, poci="Y"),
            make_snapshot(3, ecl=-9, poci="Y", pryr=7, prlt=20),
        ],
        {"ecl_m_prm": 11, "ecl_m_rem": -14},
    ),
}


def compute_movements(spark, rows):
    snapshots_df = snapshots(spark, rows)
    return with_movements(build_dense_panel(snapshots_df, compute_period(snapshots_df)))


@pytest.fixture(scope="module")
def march(spark):
    rows = [
        row | {"cust": n}
        for n, (account_rows, _) in enumerate(EXAMPLES.values())
        for row in account_rows
    ]
    march_rows = (
        compute_movements(spark, rows)
        .filter("date = '2024-03-01'")
        .orderBy("cust")
        .collect()
    )
    return dict(zip(EXAMPLES, march_rows, strict=True))


@pytest.mark.parametrize("example", EXAMPLES)
def test_movements_match_worked_example(march, example):
    expected = (
        dict.fromkeys([*MOVEMENT_COLUMNS, "gca_ch", "ecl_ch"], 0) | EXAMPLES[example][1]
    )
    for balance_type in ("gca", "ecl"):
        expected[f"{balance_type}_m_tfr_o"] = -expected[f"{balance_type}_m_tfr_i"]
    assert {name: march[example][name] for name in expected} == expected


def test_derives_category_from_stage_write_off_and_poci(spark):
    poci_flags = ("N", "Y", None, "y")
    expected = {
        (1, 50): (3, 5, 3, None),
        (1, None): (1, 4, 1, None),
        (2, 0): (2, 4, 2, None),
        (3, None): (3, 5, 3, None),
        (None, None): (1, 4, None, None),
        (7, None): (None, None, None, None),
    }
    cases = [(stage, wof, poci) for stage, wof in expected for poci in poci_flags]
    rows = [
        make_snapshot(1, cust=n, stage=s, wof=w, poci=p)
        for n, (s, w, p) in enumerate(cases)
    ]
    actual = build_reported_panel(snapshots(spark, rows)).orderBy("cust").collect()
    assert [row.own_ctgy for row in actual] == [
        ctgy for row in expected.values() for ctgy in row
    ]


def test_coverage_ratio_for_each_opening_position(spark):
    cases = [
        ((1000, -9.5), (1, -1), "0.01"),
        ((100, 32), (1, -1), "0.00"),
        ((100, -126), (1, 0), "1.00"),
        ((-100, 25), (1, 0), "0.25"),
        ((0, -1), (100, 0), "1.00"),
        ((0, 1), (100, -50), "0.00"),
        ((0, 0), (100, -50), "0.50"),
        ((0, 0), (0, -1), "1.00"),
        ((0, 0), (0, 0), "None"),
    ]
    rows = [
        make_snapshot(mth, bal, cust=n, ecl=ecl)
        for n, (opening, closing, _) in enumerate(cases)
        for mth, (bal, ecl) in ((1, opening), (2, closing))
    ]
    actual = [
        str(row.cover)
        for row in compute_movements(spark, rows).orderBy("mth", "cust").collect()
    ]
    assert actual == ["None"] * len(cases) + [coverage for *_, coverage in cases]


def test_coverage_ratio_rounds_half_to_even(spark):
    rows = [
        make_snapshot(m, 1000, cust=n, ecl=-10 * n - 5)
        for n in range(100)
        for m in (1, 2)
    ]
    actual = count_rows_by_value(
        compute_movements(spark, rows).filter("mth = 2"), "cust", "cover"
    )
    assert set(actual) == {(n, Decimal(n + n % 2) / 100) for n in range(100)}


def test_migration_entries_are_posted_to_both_categories(spark):
    rows, _ = EXAMPLES["improvement while repaying transfers what is left"]
    ledger_df = build_ledger_entries(compute_movements(spark, rows)).filter("month = 3")
    assert set(
        count_rows_by_value(ledger_df, "date", "cust", "ctgy_op", "ctgy_cl")
    ) == {(date(2024, 3, 1), "1_10", 3, 2)}
    assert count_rows_by_value(
        ledger_df, "bal_type", "m_type", "ctgy", "tran_ccy"
    ) == Counter(
        [
            ("gca", "op", 3, 2000),
            ("gca", "m.rd.t", 3, -500),
            ("gca", "tfr.3.2", 3, -1500),
            ("gca", "tfr.3.2", 2, 1500),
            ("gca", "cl", 2, 1500),
            ("ecl", "op", 3, -450),
            ("ecl", "m.rd.t", 3, 110),
            ("ecl", "tfr.3.2", 3, 340),
            ("ecl", "tfr.3.2", 2, -340),
            ("ecl", "m.rem.mig", 2, 240),
            ("ecl", "cl", 2, -100),
        ]
    )


@pytest.mark.parametrize(
    "query", ["wide_movements", "movement_ledger", "monthly_close"]
)
def test_preserves_precision_at_max_amount_and_period(spark, tmp_path, query):
    max_amount = Decimal("9999999999999999.99")
    rows = [
        make_snapshot(
            mth,
            sign * max_amount,
            cust=2**63 - n,
            type=loan_type,
            gca=-sign * max_amount,
            ecl=-max_amount,
            wof=max_amount,
        )
        | {"year": year, "prlt": max_amount, "poci": "NY"[mth % 2]}
        for n, loan_type in ((1, "term"), (2, "rvlv"))
        for year, mth, sign in (
            (2000, 1, -1),
            (2000, 2, 1),
            (2099, 11, 1),
            (2099, 12, -1),
        )
    ]
    book_dir = write_book(tmp_path, loan_snapshots=rows)
    assert_matches_sql(all_queries()[query](spark, book_dir), query, book_dir)
