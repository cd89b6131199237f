"""Graph-based reports on the unit hierarchy, refinancing chains and guarantees."""

from pyspark.sql import DataFrame

from loanflow.operators.calendar import Period
from loanflow.operators.frames import (
    derive_columns,
    null_safe_join,
    project_columns,
    salted_join,
    summarize,
)
from loanflow.operators.graphs import (
    find_ancestors,
    find_roots,
    find_connected_components,
)
from loanflow.reports.disclosures import ROLL_FORWARD_KEY, build_roll_forward
from loanflow.sources.workspace import materialize_lookup, stage


def consolidate_units(book: DataFrame, period: Period, units: DataFrame) -> DataFrame:
    """Consolidate each unit's roll-forward with those of its descendants, without eliminations.

    Loans with a null or unknown unit appear once, under a null unit. The ledger is pre-aggregated
    per unit, so only totals are replicated to ancestors.
    """
    ancestors = find_ancestors(
        project_columns(units, node="unit", parent="parent_unit")
    )
    ancestors = materialize_lookup(project_columns(ancestors, "ancestor", unit="node"))
    unit_totals = null_safe_join(
        build_roll_forward(book, period, ["unit"]), ancestors, ["unit"], "left"
    )
    return summarize(
        derive_columns(unit_totals, unit="ancestor"),
        ["unit", *ROLL_FORWARD_KEY],
        amount="sum(amount)",
        entries="sum(entries)",
    )


def trace_refinancing_chains(accounts: DataFrame) -> DataFrame:
    """Trace each loan to its original loan, to distinguish rollovers from new lending.

    The status is 'complete', 'broken' if the chain references an unknown loan, or 'loop' for a cycle.
    """
    roots = find_roots(project_columns(accounts, node="cust", parent="refinanced_from"))
    root_lookup = project_columns(accounts, "opened_on", "refinanced_from", root="cust")
    return project_columns(
        null_safe_join(roots, root_lookup, ["root"], "left"),
        cust="node",
        original_cust="root",
        original_opened_on="opened_on",
        refinancings="CAST(hops AS int)",
        status="if(root IS NULL, 'loop', if(refinanced_from IS NULL, 'complete', 'broken'))",
    )


def find_connected_borrowers(
    latest_snapshots: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Assign each loan to a group of parties linked by guarantees, keyed by its smallest party ID.

    `latest_snapshots` holds the accepted snapshots of one month. A loan is flagged `needs_review`
    if it is performing in that month while another loan in its group is in stage 3.
    """
    components = find_connected_components(
        project_columns(accounts, a="borrower_id", b="guarantor_id")
    )
    impairment_status = summarize(
        latest_snapshots, ["cust"], in_stage_3="count_if(stage = 3) > 0"
    )
    loans = project_columns(
        accounts.filter("borrower_id IS NOT NULL"), "cust", "borrower_id"
    )
    loans = null_safe_join(
        loans,
        project_columns(components, "root", borrower_id="node"),
        ["borrower_id"],
        "left",
    )
    loans = stage(
        project_columns(
            loans.join(impairment_status, "cust", "left"),
            *("cust", "borrower_id"),
            group_id="coalesce(root, borrower_id)",
            performing="in_stage_3 IS FALSE",
            impaired="in_stage_3 IS TRUE",
        )
    )
    group_stats = summarize(
        loans, ["group_id"], group_loans="count(*)", tainted="bool_or(impaired)"
    )
    return project_columns(
        salted_join(loans, group_stats, "group_id", "inner", vary=["cust"]),
        *("cust", "borrower_id", "group_id", "group_loans", "impaired"),
        needs_review="performing AND tainted",
    )
