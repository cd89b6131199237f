"""Compute group-level eliminations for loans transferred between reporting units.

The source unit books a transfer as a repayment and the target unit as a drawdown. At group level the
loan is a single account, so its ledger is rebuilt on a consolidated basis and the difference from
the units' entries is eliminated.
"""

from pyspark.sql import DataFrame

from loanflow.functions.amounts import total
from loanflow.operators.calendar import Period
from loanflow.operators.frames import (
    derive_columns,
    null_safe_join,
    project_columns,
    summarize,
)
from loanflow.operators.ledger import build_ledger
from loanflow.reports.submissions import unit_moves
from loanflow.schemas import ACCOUNT_KEY, ENTRY_AMOUNT_TYPE
from loanflow.sources.runs import RunStore
from loanflow.sources.workspace import materialize_lookup, stage


def run_eliminations(book: DataFrame, period: Period, output_dir: str) -> DataFrame:
    """Publish `eliminations` and `ambiguous_moves` for a materialized book, and return the eliminations.

    Multiple transfers of the same `cust` in one month are ambiguous and are not eliminated.
    """
    transfers = stage(unit_moves(book))
    key_cols = ["cust", "date"]
    transfer_counts = summarize(
        transfers,
        key_cols,
        moves="count(*)",
        from_unit="min(from_unit)",
        to_unit="min(to_unit)",
    )
    ambiguous = null_safe_join(
        transfers,
        project_columns(transfer_counts.filter("moves > 1"), *key_cols),
        key_cols,
        "semi",
    )
    eliminations = _compute_eliminations(
        book, period, transfer_counts.filter("moves = 1")
    )
    with RunStore(book.sparkSession, output_dir).begin() as run:
        run.store("ambiguous_moves", ambiguous)
        return run.store("eliminations", eliminations)


def _compute_eliminations(
    book: DataFrame, period: Period, transfers: DataFrame
) -> DataFrame:
    accounts = materialize_lookup(_find_linked_accounts(transfers))
    df = stage(
        derive_columns(
            null_safe_join(book, accounts, ACCOUNT_KEY, "inner"), loan="cust"
        )
    )
    passthrough_cols = ["loan", "first_unit", "ccy"]
    unit_ledger = derive_columns(
        build_ledger(df, period, passthrough_cols), merged="false"
    )
    group_ledger = derive_columns(
        build_ledger(derive_columns(df, unit="first_unit"), period, passthrough_cols),
        merged="true",
    )
    totals = summarize(
        derive_columns(unit_ledger.union(group_ledger), cust="loan"),
        ["cust", "first_unit", "date", "ccy", "bal_type", "m_type", "ctgy"],
        booked=total("tran_ccy", "NOT merged", ENTRY_AMOUNT_TYPE),
        group_amount=total("tran_ccy", "merged", ENTRY_AMOUNT_TYPE),
    )
    differences = derive_columns(
        totals, elimination=f"CAST(group_amount - booked AS {ENTRY_AMOUNT_TYPE})"
    )
    return differences.filter("elimination <> 0")


def _find_linked_accounts(transfers: DataFrame) -> DataFrame:
    """Return every source and target account of a transfer, with the `first_unit` of its transfer chain.

    The input has at most one transfer per `cust` and month, so the collected lists stay small.
    """
    first_unit_expr = "nvl(get(filter(seen, a -> a.unit = move.from_unit), 0).first_unit, move.from_unit)"
    units_expr = "array(move.from_unit, move.to_unit)"
    accounts_expr = f"""
        aggregate(
            sort_array(collect_list(struct(date, from_unit, to_unit))),
            CAST(array() AS array<struct<unit: bigint, first_unit: bigint>>),
            (seen, move) -> array_union(
                seen, transform({units_expr}, unit -> struct(unit AS unit, {first_unit_expr} AS first_unit))
            )
        )"""
    return project_columns(
        summarize(transfers, ["cust"], accounts=accounts_expr),
        "cust",
        "inline(accounts)",
    )
