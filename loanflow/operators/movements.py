"""Compute the movements that roll each account-month forward from opening to closing balances.

Two balances are covered: the gross carrying amount (`gca`) and the expected credit loss
allowance (`ecl`). A movement is named `<balance>_m_<kind>`:

    dd_r, rd_r      drawdown and repayment of a revolving loan
    dd_t            drawdown of a term loan
    rd_t, rd_t_f    partial and final repayment of a term loan
    wof             write-off
    oth             change in effective-interest adjustments (gca only)
    prm             change of method (ecl only)
    rem, rem_mig    remeasurement without and with a change of category (ecl only)
    tfr_o, tfr_i    transfer out of the old category and into the new one

Every rule depends on a single panel row, so none requires a shuffle, and Catalyst prunes those
whose columns are unused. A movement that cannot be determined is null.
"""

from pyspark.sql import DataFrame

from loanflow.functions.amounts import safe_divide
from loanflow.operators.frames import (
    derive_columns,
    derive_without_pushdown,
    project_columns,
    split_generated_code,
)
from loanflow.schemas import ENTRY_AMOUNT_TYPE, FLOW_AMOUNT_TYPE

FLOW_TYPES = ("dd_r", "dd_t", "rd_t_f", "rd_t", "rd_r")
MOVEMENT_TYPES = {
    "gca": (*FLOW_TYPES, "oth", "wof", "tfr_o", "tfr_i"),
    "ecl": (*FLOW_TYPES, "wof", "prm", "rem_mig", "rem", "tfr_o", "tfr_i"),
}
MOVEMENT_COLUMNS = tuple(
    f"{balance}_m_{kind}" for balance, kinds in MOVEMENT_TYPES.items() for kind in kinds
)

WIDE_COLUMNS = (
    *("date", "cust", "year", "mth", "ccy", "type", "stage", "poci"),
    *("gca_cl", "bal_cl", "ecl_cl", "wof_cl", "pryr", "prlt", "ctgy_cl"),
    *("gca_op", "bal_op", "bal_pr", "ecl_op", "ctgy_op"),
    *("bal_y", "bal_y_dd", "bal_y_rd", "cover_cl", "cover_op", "cover"),
    *("incr_decr", "ctgy_dir", "pre_post", "pre_stage"),
    *MOVEMENT_COLUMNS,
    *("gca_ch", "ecl_ch"),
)


def with_movements(panel: DataFrame) -> DataFrame:
    """Add all twenty movements, their intermediate columns and the two reconciliation checks."""
    return (
        panel.transform(_with_cumulative_flow)
        .transform(_with_coverage)
        .transform(_with_flow_timing)
        .transform(_with_carrying_amount_movements)
        .transform(split_generated_code)
        .transform(_with_allowance_movements)
        .transform(_with_transfers)
        .transform(split_generated_code)
        .transform(_with_reconciliation_checks)
    )


def build_wide_table(movements: DataFrame) -> DataFrame:
    """Build the wide table for analysts, with `cust` set to the account label."""
    return project_columns(derive_columns(movements, cust="account"), *WIDE_COLUMNS)


def filter_unreconciled(panel: DataFrame) -> DataFrame:
    """Return the rows of `with_movements` where opening plus movements does not equal closing."""
    account_months = derive_without_pushdown(
        with_movements(panel), gap="struct(gca_ch, ecl_ch)"
    )
    return account_months.filter("gap.gca_ch <> 0 OR gap.ecl_ch <> 0").drop("gap")


def _flow_sum_expr(balance: str) -> str:
    return " + ".join(f"{balance}_m_{kind}" for kind in FLOW_TYPES)


def _with_cumulative_flow(panel: DataFrame) -> DataFrame:
    """Add net lending before write-offs, for the month (`net`) and since the base month (`bal_y`)."""
    panel = derive_columns(
        panel,
        net=f"CAST(bal_cl - bal_op + wof_cl AS {FLOW_AMOUNT_TYPE})",
        bal_y=f"CAST(bal_cl - bal_pr + wof_to_date AS {FLOW_AMOUNT_TYPE})",
    )
    return derive_columns(
        panel, bal_y_dd="greatest(bal_y, 0)", bal_y_rd="least(bal_y, 0)"
    )


def _with_coverage(panel: DataFrame) -> DataFrame:
    """Add `cover`, the coverage ratio applied to flows to derive their allowance movements.

    It is the opening coverage, or the closing coverage if the opening balance and allowance are
    both zero, rounded half to even and clamped to [0, 1]. On a zero balance, a negative allowance
    gives 1 and a positive one gives 0.
    """

    def coverage_expr(ecl: str, bal: str) -> str:
        return f"""
            CASE
                WHEN {bal} <> 0 THEN least(greatest(bround(-{ecl} / {bal}, 2), 0), 1)
                WHEN {ecl} < 0 THEN 1
                WHEN {ecl} > 0 THEN 0
            END"""

    opening = coverage_expr("ecl_op", "bal_op")
    closing = coverage_expr("ecl_cl", "bal_cl")
    return derive_columns(
        panel,
        cover_cl=safe_divide("-ecl_cl", "bal_cl"),
        cover_op=safe_divide("-ecl_op", "bal_op"),
        cover=f"CAST(if(bal_op = 0 AND ecl_op = 0, {closing}, {opening}) AS decimal(3,2))",
    )


def _with_flow_timing(panel: DataFrame) -> DataFrame:
    """Flag whether flows are booked before ('pre') or after ('post') a change of category.

    A loan is assumed to have been drawn before it deteriorated and repaid before it improved.
    `pre_stage` is the category that its flows are booked to.
    """
    panel = derive_columns(
        panel,
        incr_decr="if(bal_cl > bal_op, 'incr', if(bal_cl < bal_op, 'decr', 'unch'))",
        ctgy_dir="if(ctgy_cl > ctgy_op, 'D', if(ctgy_cl < ctgy_op, 'I', 'U'))",
        migrated="(ctgy_cl <> ctgy_op) IS TRUE",
        flows_first="""
            (ctgy_cl > ctgy_op AND bal_cl > bal_op OR ctgy_cl < ctgy_op AND bal_cl < bal_op)
            IS TRUE""",
    )
    return derive_columns(
        panel,
        pre_post="if(flows_first, 'pre', 'post')",
        pre_stage="if(flows_first, ctgy_op, ctgy_cl)",
    )


def _with_carrying_amount_movements(panel: DataFrame) -> DataFrame:
    """Split `net` by loan type, and add the write-off and the change in interest adjustments.

    A term loan's flow is classified by the direction of its balance change. A revolving loan's flow
    is a drawdown while its cumulative flow is positive and a repayment while it is negative.
    """

    def flow_expr(condition: str, amount: str = "net") -> str:
        return f"CAST(CASE ({condition}) WHEN true THEN {amount} WHEN false THEN 0 END AS {FLOW_AMOUNT_TYPE})"

    panel = derive_columns(
        panel, above_base="if(is_base, NULL, bal_y_dd - greatest(bal_y - net, 0))"
    )
    return derive_columns(
        panel,
        gca_m_dd_r=flow_expr("type = 'rvlv'", "above_base"),
        gca_m_rd_r=flow_expr("type = 'rvlv'", "net - above_base"),
        gca_m_dd_t=flow_expr("type = 'term' AND incr_decr = 'incr'"),
        gca_m_rd_t=flow_expr("type = 'term' AND incr_decr = 'decr' AND bal_cl <> 0"),
        gca_m_rd_t_f=flow_expr("type = 'term' AND incr_decr = 'decr' AND bal_cl = 0"),
        gca_m_wof=f"CAST(-wof_cl AS {FLOW_AMOUNT_TYPE})",
        gca_m_oth=f"CAST((gca_cl - gca_op) - (bal_cl - bal_op) AS {FLOW_AMOUNT_TYPE})",
    )


def _with_allowance_movements(panel: DataFrame) -> DataFrame:
    """Add allowance movements for flows, write-offs, method changes and residual remeasurement.

    A method change is measured against the prior method's 12-month loss in category 1 and its
    lifetime loss elsewhere.
    """
    prior_loss = "if(ctgy_cl = 1, pryr, prlt)"
    panel = derive_columns(
        panel,
        **{
            f"ecl_m_{kind}": f"CAST(-cover * gca_m_{kind} AS {ENTRY_AMOUNT_TYPE})"
            for kind in FLOW_TYPES
        },
        ecl_m_wof=f"CAST(wof_cl AS {ENTRY_AMOUNT_TYPE})",
        ecl_m_prm=f"CAST(if({prior_loss} = 0, 0, ecl_cl + {prior_loss}) AS {ENTRY_AMOUNT_TYPE})",
    )
    explained_change = f"{_flow_sum_expr('ecl')} + ecl_m_wof + ecl_m_prm"
    panel = derive_columns(
        panel,
        remeasured=f"CAST(ecl_cl - ecl_op - ({explained_change}) AS {ENTRY_AMOUNT_TYPE})",
    )
    return derive_columns(
        panel,
        ecl_m_rem_mig="if(migrated, remeasured, 0)",
        ecl_m_rem="if(migrated, 0, remeasured)",
    )


def _with_transfers(panel: DataFrame) -> DataFrame:
    """Transfer the opening balance, plus any flows booked to the old category, to the new one."""

    def transfer_expr(balance: str, data_type: str) -> str:
        amount = f"{balance}_op + if(flows_first, {_flow_sum_expr(balance)}, 0)"
        return f"CAST(if(migrated, {amount}, 0) AS {data_type})"

    panel = derive_columns(
        panel,
        gca_m_tfr_i=transfer_expr("gca", FLOW_AMOUNT_TYPE),
        ecl_m_tfr_i=transfer_expr("ecl", ENTRY_AMOUNT_TYPE),
    )
    return derive_columns(panel, gca_m_tfr_o="-gca_m_tfr_i", ecl_m_tfr_o="-ecl_m_tfr_i")


def _with_reconciliation_checks(panel: DataFrame) -> DataFrame:
    """Add the reconciliation differences: opening plus movements minus closing.

    Differences are reported, never offset with a balancing entry.
    """

    def difference_expr(balance: str) -> str:
        movement_sum = " + ".join(
            f"coalesce({balance}_m_{kind}, 0)" for kind in MOVEMENT_TYPES[balance]
        )
        return (
            f"CAST({balance}_op + {movement_sum} - {balance}_cl AS {ENTRY_AMOUNT_TYPE})"
        )

    panel = derive_columns(
        panel, gca_ch=difference_expr("gca"), ecl_ch=difference_expr("ecl")
    )
    return derive_columns(panel, reconciled="gca_ch = 0 AND ecl_ch = 0")
