"""Generate a small random loan book with a high rate of invalid and edge-case rows.

All data, including the corrupted CSV text, is synthetic test data. Values are drawn from short
lists so that ties, zeros, duplicates and conflicts occur often.
"""

import random
from datetime import date, datetime, timedelta

from loanflow.schemas import SNAPSHOT_SCHEMA
from tests.support import SNAPSHOT_CSV_HEADER

LOAN_IDS = range(-3, 150)
UNITS = (1, 2, 3, 10, 11, 99)
MONTHS = [(2021 + index // 12, index % 12 + 1) for index in range(9, 40) if index != 21]
BALANCES = (0, 0, 0.01, -250, 200, 1000, 1000, 1000, 4000, 77777.77, 1234567.89)
ALLOWANCES = (0, 0, -1, -5, -45, -225, -575, -545, -9000, 12.34)


def generate_messy_tables(seed):
    """Return rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    snapshots = _generate_snapshots(rng)
    return {
        "loan_snapshots": snapshots,
        "snapshot_lines": _generate_file_lines(rng, snapshots[:400]),
        "snapshot_corrections": _generate_corrections(rng, snapshots),
        "ledger_archive": _generate_archive(rng),
        "write_off_approvals": _generate_approvals(rng, snapshots),
        "loan_accounts": _generate_accounts(rng),
        "reporting_units": [
            (1, 2, "in a loop", "ytd"),
            (2, 3, "in a loop", "month"),
            (3, 1, "in a loop", "YTD"),
            (4, 4, "its own parent", None),
            (10, 11, None, "ytd"),
            (11, 12, "below a holding", None),
            (12, 500, "unknown parent", None),
        ],
        "fx_rates": _generate_rates(rng),
    }


def _maybe_edge_case(rng, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.12 else default


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_snapshot_values(rng, loan_type):
    bal = rng.choice(BALANCES)
    return {
        "ccy": _maybe_edge_case(rng, "eur", None, "usd", " USD", "gbp", "", "€"),
        "type": _maybe_edge_case(rng, loan_type, None, None, "term", "rvlv", "TERM"),
        "stage": _maybe_edge_case(
            rng, rng.choice((1, 1, 1, 1, 1, 1, 2, 3)), None, None, 0, 9
        ),
        "poci": _maybe_edge_case(rng, "N", "Y", "Y", None, None, "y", ""),
        "gca": _maybe_edge_case(rng, bal, None, 0, 1005.5),
        "bal": _maybe_edge_case(rng, bal, None, bal),
        "ecl": _maybe_edge_case(rng, rng.choice(ALLOWANCES), None, -17.01),
        "wof": _maybe_edge_case(rng, None, 0, 40, 1000, -5),
        "pryr": _maybe_edge_case(rng, None, 0, 3),
        "prlt": _maybe_edge_case(rng, None, 0, 9),
    }


def _generate_snapshots(rng):
    rows = []
    for cust in [*LOAN_IDS, *LOAN_IDS[:60]]:
        unit = rng.choice((*UNITS, None))
        loan_type = rng.choice(("term", "rvlv", "term", "rvlv", None))
        start = max(0, rng.randrange(-10, len(MONTHS)))
        for year, mth in MONTHS[start : start + rng.choice((1, 3, 6, 15, 40))]:
            for _ in range(_maybe_edge_case(rng, 1, 0, 0, 2)):
                next_month = datetime(year + mth // 12, mth % 12 + 1, 1)
                delay = timedelta(hours=rng.choice((24, 48, 73, 215, 216, 240, 2000)))
                key = {
                    "cust": cust,
                    "unit": _maybe_edge_case(rng, unit, None),
                    "year": year,
                    "mth": mth,
                }
                rows.append(
                    {
                        **key,
                        **_generate_snapshot_values(rng, loan_type),
                        "loaded_at": next_month + delay,
                    }
                )
    invalid_keys = (
        {"cust": None},
        {"year": None},
        {"year": 2**31 - 1},
        {"mth": 13},
        {"unit": None},
    )
    rows += [row | rng.choice(invalid_keys) for row in rng.sample(rows, 80)]
    rows += [
        row | {"loaded_at": datetime(2025, 3, 9, 2, 30)} for row in rng.sample(rows, 40)
    ]
    return _add_duplicates(rng, rows)


def _generate_file_lines(rng, snapshots):
    quoted_header = ",".join(f'"{name}"' for name in SNAPSHOT_SCHEMA)
    first_lines = {
        "plain.csv": SNAPSHOT_CSV_HEADER,
        "_marked 100% + é.csv": f"\ufeff{SNAPSHOT_CSV_HEADER}\r",
        "../a=b/quoted.csv": quoted_header,
        "": SNAPSHOT_CSV_HEADER,
        "swapped.csv": SNAPSHOT_CSV_HEADER.replace("gca,bal", "bal,gca"),
        "late header.csv": "",
    }
    files = {name: [line] for name, line in first_lines.items()}
    edge_cases = (
        "",
        '""',
        '"NA"',
        " 1",
        "+2",
        "3e+05",
        "1.005",
        '"1,5"',
        'a"b',
        '"a""b"',
        "1e17",
    )
    for row in snapshots:
        fields = [
            "NA" if row[name] is None else str(row[name]) for name in SNAPSHOT_SCHEMA
        ]
        index = rng.randrange(len(fields))
        fields[index] = rng.choice(
            (fields[index], f'"{fields[index]}"', rng.choice(edge_cases))
        )
        line = ",".join(fields)
        line = _maybe_edge_case(
            rng,
            line,
            "",
            "\r",
            SNAPSHOT_CSV_HEADER,
            f"{line},",
            f"\ufeff{line}\r",
            line[:20],
            "END",
        )
        rng.choice(list(files.values())).append(line)
    return [
        (name, 3 * line_index - 7, line)
        for name, lines in files.items()
        for line_index, line in reversed(list(enumerate(lines)))
    ]


def _generate_corrections(rng, snapshots):
    targets = rng.sample(snapshots, 90)
    rows = [
        {
            **rng.choice(targets),
            **_generate_snapshot_values(rng, "term"),
            "correction_id": correction_id,
            "issued_at": datetime(2024, 6, rng.randint(1, 6)),
            "change_kind": _maybe_edge_case(
                rng, rng.choice(("upsert", "delete")), None, "UPSERT"
            ),
            "reason": rng.choice((None, "", "réévalué\non request")),
        }
        for correction_id in rng.sample(range(1000), 200)
    ]
    return _add_duplicates(rng, rows)


def _generate_archive(rng):
    rows = []
    for _ in range(500):
        entry_date = date(
            2021, rng.choice((1, 2, 3, 5, 6)), _maybe_edge_case(rng, 1, 17)
        )
        rows.append(
            {
                "date": entry_date,
                "year": 1999,
                "month": 7,
                "cust": rng.choice(("1_1", "1_2", "2_NA", "10_1", "3_1", "4_1", "5_1")),
                "ctgy": _maybe_edge_case(rng, rng.choice((1, 2)), None, 3),
                "bal_type": _maybe_edge_case(rng, rng.choice(("gca", "ecl")), "GCA"),
                "m_type": rng.choice(
                    ("op", "cl", "m.oth", "tfr.1.2", "tfr.1.2", "tfr.2.1", "tfr")
                ),
                "tran_ccy": _maybe_edge_case(rng, rng.choice((5, -5)), None, 0, 0.0001),
            }
        )
    return _add_duplicates(rng, rows)


def _generate_approvals(rng, snapshots):
    written_off = [row for row in snapshots if row["wof"]]
    epsilon = timedelta(microseconds=1)
    lead_times = (
        timedelta(0),
        -epsilon,
        timedelta(days=20),
        timedelta(days=60),
        timedelta(days=60) + epsilon,
    )
    rows = [
        {
            "approval_id": approval_id,
            "approved_at": row["loaded_at"] - rng.choice(lead_times),
            "cust": row["cust"],
            "unit": row["unit"],
            "amount": _maybe_edge_case(rng, row["wof"], None, 0, 1),
        }
        for approval_id, row in enumerate(rng.choices(written_off, k=150))
    ]
    return _add_duplicates(rng, rows)


def _generate_accounts(rng):
    return [
        {
            "cust": cust,
            "borrower_id": _maybe_edge_case(rng, rng.randrange(-5, 130), None),
            "guarantor_id": rng.choice((None, rng.randrange(-9, 130))),
            "sector": _maybe_edge_case(
                rng, rng.choice(("household", "corporate")), None, "Household ", "x"
            ),
            "opened_on": _maybe_edge_case(rng, date(2020, rng.randint(1, 12), 5), None),
            "matures_on": rng.choice(
                (None, date(2023, rng.randint(1, 12), 5), date(2199, 12, 31))
            ),
            "credit_limit": _maybe_edge_case(
                rng, rng.choice((1000, 5000, 2000000)), None, 0, -1
            ),
            "interest_rate": _maybe_edge_case(rng, 0.05, None, -0.01, 99),
            "refinanced_from": rng.choice(
                (None, cust - 1, cust - 1, cust + 1, rng.randrange(200))
            ),
        }
        for cust in LOAN_IDS
        if cust % 17
    ]


def _generate_rates(rng):
    rows = [
        {
            "ccy": rng.choice(("usd", " USD", "gbp", "eur", "chf")),
            "rate_date": date(
                rng.choice((2022, 2023)), rng.randint(1, 12), rng.choice((1, 28))
            ),
            "eur_rate": _maybe_edge_case(
                rng, rng.choice((0.5, 0.912345, 1.125)), None, 0, -1
            ),
            "published_at": datetime(2024, 1, rng.randint(1, 2)),
        }
        for _ in range(90)
    ]
    return _add_duplicates(rng, rows)
