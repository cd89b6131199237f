"""Monetary arithmetic. Amounts stay exact decimals; only ratios for display are doubles."""

from loanflow.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE


def coalesce_zero(amount: str, kind: str = MONEY_TYPE) -> str:
    """Replace a null amount with 0 and cast to the SQL type `kind`."""
    return f"CAST(coalesce({amount}, 0) AS {kind})"


def total(amount: str, where: str | None = None, kind: str = MONEY_TOTAL_TYPE) -> str:
    """Sum an amount over the rows matching `where`, returning 0 if there are none."""
    return coalesce_zero(
        f"sum({amount})" + (f" FILTER (WHERE {where})" if where else ""), kind
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null when the denominator is 0."""
    return f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"


def clamp(ratio: str) -> str:
    """Clamp a ratio to [0, 1]. Unlike `least(greatest(...))`, this preserves nulls."""
    return f"CASE WHEN {ratio} <= 0 THEN 0 WHEN {ratio} > 1 THEN 1 ELSE {ratio} END"
