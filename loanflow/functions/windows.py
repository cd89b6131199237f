"""Window clauses partitioned by account. All except `next_months_window` share a single sort."""

_BY_MONTH = "PARTITION BY cust, unit ORDER BY year, mth"

ACCOUNT_WINDOW = f"OVER ({_BY_MONTH})"
SAME_MONTH_WINDOW = f"OVER ({_BY_MONTH} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
CUMULATIVE_WINDOW = (
    f"OVER ({_BY_MONTH} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)
PRECEDING_WINDOW = (
    f"OVER ({_BY_MONTH} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
LIFETIME_WINDOW = (
    f"OVER ({_BY_MONTH} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)


def next_months_window(num_months: int) -> str:
    """Build a per-account window over the `num_months` months after the current `month_id`."""
    window_frame = f"RANGE BETWEEN 1 FOLLOWING AND {num_months} FOLLOWING"
    return f"OVER (PARTITION BY cust, unit ORDER BY month_id {window_frame})"
