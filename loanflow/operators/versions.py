"""Build the ledger's history as of every monthly close, without recomputing it for each one.

A close is identified by its month and includes the rows loaded before its deadline. Most rows only
append to a loan's history and leave its earlier entries unchanged. Each loan's closes are therefore
split into spans [`since`, `until`) at the few closes that restate it. The ledger is computed once
per span from all rows known by the span's end, and an account-month is valid from the close that
introduced it. The total cost is one ledger plus one extra copy of a loan per restatement.
"""

from itertools import groupby, pairwise

from pyspark.sql import DataFrame

from loanflow.functions.codes import ACCOUNT_LABEL
from loanflow.functions.months import (
    DEADLINE_DAY,
    SNAPSHOT_MONTH,
    first_day,
    to_month_id,
)
from loanflow.functions.windows import ACCOUNT_WINDOW
from loanflow.operators.calendar import EMPTY_PERIOD, Period
from loanflow.operators.frames import derive_columns, project_columns, summarize
from loanflow.operators.ledger import build_ledger_entries
from loanflow.operators.movements import with_movements
from loanflow.operators.panel import POSITION_COLUMNS, build_reported_panel, spread
from loanflow.operators.sizing import repartition_by_size
from loanflow.operators.validation import (
    HAS_VALID_KEY,
    VERSION_STRUCT,
    keep_min_max_versions,
    profile_snapshots,
)
from loanflow.schemas import LEDGER_SCHEMA, SNAPSHOT_KEY
from loanflow.sources.workspace import stage

OPEN_ENDED_CLOSE = 2**31 - 1
NEXT_CLOSE = f"{to_month_id('loaded_at')} + int(day(loaded_at) >= {DEADLINE_DAY})"
VALIDITY_COLUMNS = ("known_from", "known_to")
ESTIMATED_ENTRIES_PER_MONTH = 8

# (close, new period) for each close that changed the period, in ascending order.
PeriodsByClose = list[tuple[int, Period]]


def build_ledger_versions(snapshots: DataFrame) -> DataFrame:
    """Build versioned ledger entries from raw snapshots with `loaded_at`.

    Each entry appears once per maximal interval of consecutive closes in which it was valid.
    `known_from` is the date of the interval's first close, and `known_to` the date of the first
    close after it, or null. `prior_period` flags entries for a month that the previous close had
    already covered. Each output partition contains only a few distinct `known_from` values.

    Only the entries of a revised account-month can stay valid across versions, so only those are
    compared. All other entries are generated after the last shuffle.
    """
    book = stage(_accepted_by_span(snapshots))
    periods_by_close = _collect_periods_by_close(book)
    positions = stage(
        _merge_adjacent_versions(_build_position_versions(book, periods_by_close))
    )
    unrevised = positions.filter("NOT revised").hint("rebalance", "known_from")
    revised = positions.filter("revised")
    revised = repartition_by_size(
        revised, ["account"], ESTIMATED_ENTRIES_PER_MONTH * revised.count()
    )
    merged_entries = _join_runs(
        build_ledger_entries(with_movements(revised), VALIDITY_COLUMNS)
    )
    entries = build_ledger_entries(with_movements(unrevised), VALIDITY_COLUMNS)
    entries = entries.unionByName(merged_entries.hint("rebalance", "known_from"))
    last_closed_month = _case_when_expr(
        {f"known_from > {close}": last for close, (_, last) in periods_by_close[::-1]},
        -1,
    )
    return project_columns(
        entries,
        *LEDGER_SCHEMA,
        known_from=_close_date_expr("known_from"),
        known_to=_close_date_expr(f"nullif(known_to, {OPEN_ENDED_CLOSE})"),
        prior_period=f"{to_month_id('date')} <= {last_closed_month}",
    )


def _accepted_by_span(snapshots: DataFrame) -> DataFrame:
    """Return the accepted snapshots per loan and span, with the close at which they became `known`.

    A span ends when a row arrives late (at or before the loan's latest known month) or supplies the
    loan's first unit. If any loan is skewed, rows are pre-aggregated to at most two per loan, unit,
    month and close.
    """
    rows = project_columns(
        snapshots.filter(HAS_VALID_KEY),
        *SNAPSHOT_KEY,
        known=NEXT_CLOSE,
        version=VERSION_STRUCT,
    )
    if profile_snapshots(snapshots).crowded is not None:
        rows = keep_min_max_versions(rows)
    rows = summarize(
        rows.repartition("cust"), [*SNAPSHOT_KEY, "version"], known="min(known)"
    )
    prior_window = "(PARTITION BY cust ORDER BY known RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_late = f"{SNAPSHOT_MONTH} <= max({SNAPSHOT_MONTH}) OVER {prior_window}"
    rows = derive_columns(
        rows,
        restates=f"{is_late} OR unit IS NOT NULL AND count(unit) OVER {prior_window} = 0",
    )
    split_points = "collect_set(if(restates, known, NULL)) OVER (PARTITION BY cust)"
    spans = _split_spans(
        derive_columns(
            rows,
            cuts=split_points,
            since=f"{-OPEN_ENDED_CLOSE}",
            until=f"{OPEN_ENDED_CLOSE}",
        )
    )

    unit_struct = "if(unit IS NULL, NULL, struct(year, mth, unit))"
    with_first_unit = derive_columns(
        spans, earliest=f"min({unit_struct}) OVER (PARTITION BY cust, since)"
    )
    deduplicated = summarize(
        derive_columns(with_first_unit, unit="coalesce(unit, earliest.unit)"),
        [*SNAPSHOT_KEY, "since", "until"],
        known="greatest(min(known), since)",
        version="min(version)",
        agreed="min(version) = max(version)",
    )
    return project_columns(
        deduplicated.filter("agreed"),
        *SNAPSHOT_KEY,
        "version.*",
        "known",
        "since",
        "until",
    )


def _collect_periods_by_close(book: DataFrame) -> PeriodsByClose:
    """Return the period by close, collecting only closes where a month gains its first row or loses its last."""
    events = project_columns(
        book, "stack(2, known, 1, until, -1) AS (close, step)", month=SNAPSHOT_MONTH
    )
    deltas = summarize(
        events.filter(f"close < {OPEN_ENDED_CLOSE}"),
        ["close", "month"],
        step="sum(step)",
    )
    counts = derive_columns(
        deltas, n="sum(step) OVER (PARTITION BY month ORDER BY close)"
    )
    transitions = project_columns(
        counts.filter("(n > 0) <> (n > step)"), "close", "month"
    ).collect()
    months, periods_by_close = set(), []
    for close, close_transitions in groupby(sorted(transitions), lambda row: row.close):
        months ^= {row.month for row in close_transitions}
        periods_by_close.append(
            (close, Period(min(months), max(months)) if months else EMPTY_PERIOD)
        )
    return periods_by_close


def _build_position_versions(
    book: DataFrame, periods_by_close: PeriodsByClose
) -> DataFrame:
    """Return every version of each active account-month, with its validity interval.

    Spans are split further when an account gets its first loan type, and for all accounts when the
    period changes other than by extending its end. The month after a reported one is zero-filled
    from the first close whose period includes it until the close at which its own row arrives.

    `cust` is replaced with the account label and `unit` with the span start, so all windows here
    and downstream share one shuffle.
    """
    period_resets = {
        close: current
        for (_, previous), (close, current) in pairwise(
            [(None, EMPTY_PERIOD), *periods_by_close]
        )
        if current.first != previous.first or current.last < previous.last
    }
    first_type_close = (
        "min(if(type IS NULL, NULL, known)) OVER (PARTITION BY cust, since)"
    )
    accounts = derive_columns(book, cust=ACCOUNT_LABEL).repartition("cust")
    spans = derive_columns(
        _split_spans(
            derive_columns(
                accounts,
                cuts=f"array({', '.join([first_type_close, *map(str, period_resets)])})",
            )
        ),
        unit="since",
        known="greatest(known, since)",
        base=_case_when_expr(
            {
                f"since >= {close}": period.first
                for close, period in reversed(period_resets.items())
            },
            0,
        ),
    )
    gap_start_cases = {
        f"since < {next_close} AND month_id < {period.last}": close
        for (close, period), (next_close, _) in pairwise(
            [*periods_by_close, (OPEN_ENDED_CLOSE, None)]
        )
    }
    panel = derive_columns(
        build_reported_panel(spans),
        account="cust",
        gap_from=f"greatest(known, {_case_when_expr(gap_start_cases, OPEN_ENDED_CLOSE)})",
        gap_to=f"if(month_after = month_id + 1, lead(known) {ACCOUNT_WINDOW}, until)",
    )
    return project_columns(
        spread(panel, "base", "reported_in", "reported_in + int(gap_from < gap_to)"),
        "cust",
        *POSITION_COLUMNS,
        known_from="if(observed, known, gap_from)",
        known_to="if(observed, until, gap_to)",
    )


def _merge_adjacent_versions(positions: DataFrame) -> DataFrame:
    """Merge identical versions of an account-month whose validity intervals are adjacent.

    A version is flagged `revised` if a different version immediately precedes or follows it.
    """
    window_spec = "PARTITION BY cust ORDER BY month_id, known_from"

    def is_adjacent_expr(
        offset_fn: str, neighbour_bound: str, current_bound: str
    ) -> str:
        same_month = f"{offset_fn}(month_id) OVER ({window_spec}) <=> month_id"
        return f"{same_month} AND {offset_fn}({neighbour_bound}) OVER ({window_spec}) <=> {current_bound}"

    prev_adjacent = is_adjacent_expr("lag", *VALIDITY_COLUMNS[::-1])
    next_adjacent = is_adjacent_expr("lead", *VALIDITY_COLUMNS)
    rows = derive_columns(
        project_columns(
            positions,
            "cust",
            "month_id",
            *VALIDITY_COLUMNS,
            held=f"struct({', '.join(POSITION_COLUMNS)})",
        ),
        follows=prev_adjacent,
        followed=next_adjacent,
        repeats=f"{prev_adjacent} AND lag(held) OVER ({window_spec}) <=> held",
    )
    cumulative_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    rows = derive_columns(
        rows,
        start=f"last(if(repeats, NULL, struct(known_from, follows)), true) {cumulative_window}",
        repeated=f"lead(repeats, 1, false) OVER ({window_spec})",
    )
    return project_columns(
        rows.filter("NOT repeated"),
        *("held.*", "start.known_from", "known_to"),
        revised="start.follows OR followed",
    )


def _split_spans(rows: DataFrame) -> DataFrame:
    """Split each row's span at the `cuts` inside it, keeping subspans that end after the row is `known`."""
    split_points = "filter(cuts, cut -> cut > since AND cut < until)"
    rows = derive_columns(
        rows, cuts=f"sort_array(array_union(array(since, until), {split_points}))"
    )
    subspans = derive_columns(rows, part="explode(sequence(1, size(cuts) - 1))")
    subspans = derive_columns(subspans, since="cuts[part - 1]", until="cuts[part]")
    return subspans.filter("known < until").drop("cuts", "part")


def _join_runs(rows: DataFrame) -> DataFrame:
    """Merge identical rows with contiguous validity intervals (gaps and islands).

    Within an island, `known_to` minus the cumulative interval length is constant.
    """
    value_cols = [name for name in rows.columns if name not in VALIDITY_COLUMNS]
    cumulative_window = (
        f"OVER (PARTITION BY {', '.join(value_cols)} ORDER BY known_from)"
    )
    islands = derive_columns(
        rows, run=f"known_to - sum(bigint(known_to) - known_from) {cumulative_window}"
    )
    bound_exprs = {"known_from": "min(known_from)", "known_to": "max(known_to)"}
    return summarize(islands, [*value_cols, "run"], **bound_exprs).drop("run")


def _case_when_expr(cases: dict[str, int], otherwise: int) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in cases.items()
    )
    return f"CASE {branches} WHEN true THEN {otherwise} END"


def _close_date_expr(close: str) -> str:
    return f"date_add({first_day(close)}, {DEADLINE_DAY - 1})"
