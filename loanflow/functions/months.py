"""Calendar month helpers. A `month_id` numbers months consecutively to allow integer arithmetic."""

FIRST_YEAR = 2000
LAST_YEAR = 2099
MAX_MONTHS = 12 * (LAST_YEAR - FIRST_YEAR + 1)
DEADLINE_DAY = 10

# Null when year or mth is null. The year range limits a valid book to 1,200 months, which bounds
# every per-account window and every generated calendar.
VALID_MONTH = f"(year BETWEEN {FIRST_YEAR} AND {LAST_YEAR} AND mth BETWEEN 1 AND 12)"

SNAPSHOT_MONTH = "(year * 12 + mth - 1)"


def month_id(year: int, month: int) -> int:
    """Return the month id for a calendar year and month."""
    if not 1 <= month <= 12:
        raise ValueError(f"there is no month {month}")
    return year * 12 + month - 1


def format_month(month: int) -> str:
    """Format a month id as `YYYY-MM`."""
    return f"{month // 12}-{month % 12 + 1:02}"


def to_month_id(date_expr: str) -> str:
    """Convert a date or timestamp expression to a month id."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def year_of(month_expr: str = "month_id") -> str:
    """Extract the calendar year from a month id expression."""
    return f"CAST(({month_expr}) DIV 12 AS int)"


def first_day(month_expr: str = "month_id") -> str:
    """Convert a month id expression to the first day of that month."""
    return f"make_date({year_of(month_expr)}, ({month_expr}) % 12 + 1, 1)"


def is_on_time() -> str:
    """Check that `loaded_at` precedes the following month's deadline; null if it is missing."""
    deadline = f"date_add({first_day(f'{SNAPSHOT_MONTH} + 1')}, {DEADLINE_DAY - 1})"
    return f"(CASE WHEN {VALID_MONTH} THEN CAST(loaded_at AS date) < {deadline} END)"
