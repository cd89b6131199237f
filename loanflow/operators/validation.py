"""Validate and deduplicate raw snapshots to one row per account and month for the ledger.

Each row must have an account and a valid month. A null unit is filled with the loan's earliest
non-null unit. Exact duplicates are dropped. If an account-month has conflicting rows, all of them
are rejected, because there is no way to tell which version is correct.

The snapshots are shuffled once and come out partitioned and sorted by account, so the panel and
the ledger need no further shuffle. Conflict detection reuses the same shuffle. Skewed loans are
pre-aggregated before it, and any that remain too large are processed separately. The number of
skewed loans does not affect how the other loans are processed.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from loanflow.functions.months import MAX_MONTHS, SNAPSHOT_MONTH, VALID_MONTH
from loanflow.functions.windows import ACCOUNT_WINDOW, SAME_MONTH_WINDOW
from loanflow.operators.calendar import (
    EMPTY_PERIOD,
    Period,
    compute_period,
    filter_to_period,
)
from loanflow.operators.frames import (
    derive_columns,
    null_safe_join,
    project_columns,
    union_by_name,
    summarize,
)
from loanflow.operators.sizing import repartition_by_size
from loanflow.schemas import (
    ACCOUNT_KEY,
    SNAPSHOT_SCHEMA,
    SNAPSHOT_KEY,
    SNAPSHOT_VALUE_COLUMNS,
    enforce_schema,
)
from loanflow.sources.workspace import materialize_lookup, broadcast_if_small, stage

HAS_VALID_KEY = f"(cust IS NOT NULL AND {VALID_MONTH})"
VERSION_STRUCT = f"struct({', '.join(SNAPSHOT_VALUE_COLUMNS)})"

# A loan is skewed ("crowded") if it has far more rows than there are months. Skew is detected by
# sampling, which only affects the execution path and never the result.
CROWDED_ROWS = 5_000
SAMPLED_SHARE = 0.004
MAX_LISTED_LOANS = 1_000
# Only the N most skewed loans get special handling. Any other loan holds less than 1/N of the book,
# which is no more than one shuffle partition.
MAX_CROWDED_LOANS = 200_000
# Loans above this size after pre-aggregation (spanning hundreds of units) are partitioned by account.
MAX_LOAN_ROWS = 1_000_000


class SnapshotProfile(NamedTuple):
    """Skewed loans (`crowded`), if any, the book's `period`, if confirmed, and an upper bound on its `rows`.

    A few skewed loans are held as a list for predicate pushdown, and more as a `cust` table to broadcast.
    """

    crowded: list[int] | DataFrame | None
    period: Period | None
    rows: int


def profile_snapshots(snapshots: DataFrame) -> SnapshotProfile:
    """Profile skew, period and row count in one pass over loan ids and months, without full validation.

    A loan's only row in a month is always accepted, so the earliest and latest months bound the
    book if each has such a row. To find one, loans are hashed into buckets of geometrically
    decreasing size, some of which almost always contain a single row.
    """
    keys_df = project_columns(
        _filter_valid_keys(snapshots),
        month_id=SNAPSHOT_MONTH,
        cell="int(12 * ln(abs(double(xxhash64(cust))) + 1))",
        sampled=f"if(rand(0) < {SAMPLED_SHARE}, cust, NULL)",
    )
    counts = keys_df.groupingSets(
        [["month_id", "cell"], ["sampled"]], *keys_df.columns
    ).count()
    is_skewed = f"sampled IS NOT NULL AND count >= {CROWDED_ROWS * SAMPLED_SHARE}"
    relevant_counts = counts.filter(f"month_id IS NOT NULL OR {is_skewed}")
    stats_df = summarize(
        relevant_counts,
        ["sampled", "month_id"],
        proven="bool_or(count = 1)",
        n="sum(count)",
    )
    stats = stats_df.orderBy("sampled", "month_id").take(
        MAX_MONTHS + MAX_LISTED_LOANS + 1
    )

    skewed_loans = [row.sampled for row in stats if row.sampled is not None] or None
    if skewed_loans and len(skewed_loans) > MAX_LISTED_LOANS:
        most_skewed = (
            counts.filter(is_skewed).orderBy(desc("count")).limit(MAX_CROWDED_LOANS)
        )
        skewed_loans = materialize_lookup(project_columns(most_skewed, cust="sampled"))
    period = EMPTY_PERIOD
    if month_stats := [row for row in stats if row.sampled is None]:
        first, last = month_stats[0], month_stats[-1]
        period = (
            Period(first.month_id, last.month_id)
            if first.proven and last.proven
            else None
        )
    return SnapshotProfile(skewed_loans, period, sum(month.n for month in month_stats))


def classify_snapshots(
    snapshots: DataFrame,
    profile: SnapshotProfile | None = None,
    known_unit_col: str | None = None,
) -> DataFrame:
    """Return one row per 'accepted' account-month and every 'conflict' row, labelled in `verdict`.

    `sent_unit` is the unit as received. Rows flagged `condensed` are pre-aggregated and may each
    represent many raw rows. If the input omits the loans' earlier rows, `known_unit_col` names the
    column holding each loan's earliest unit.
    """
    return union_by_name(
        *classify_snapshots_by_partitioning(snapshots, profile, known_unit_col)
    )


def classify_snapshots_by_partitioning(
    snapshots: DataFrame,
    profile: SnapshotProfile | None = None,
    known_unit_col: str | None = None,
) -> list[DataFrame]:
    """Return the rows of `classify_snapshots` as one DataFrame per partitioning scheme.

    The first is partitioned by loan and the second, if present, by account. Processing each
    separately before the union avoids another shuffle.
    """
    enforce_schema(snapshots, SNAPSHOT_SCHEMA, "snapshots")
    fallback_cols = [known_unit_col] if known_unit_col else []
    rows = project_columns(
        snapshots.filter(HAS_VALID_KEY),
        *SNAPSHOT_KEY,
        *fallback_cols,
        version=VERSION_STRUCT,
    )
    skewed_loans, _, row_count = profile or profile_snapshots(snapshots)

    def partition_and_fill_units(rows: DataFrame) -> DataFrame:
        return _fill_units_by_window(
            repartition_by_size(rows, ["cust"], row_count), *fallback_cols
        )

    if skewed_loans is None:
        return [_assign_verdicts(partition_and_fill_units(rows), condensed="false")]

    non_skewed, skewed = _split_by_loans(rows, skewed_loans)
    non_skewed = _marked(non_skewed, False)
    preaggregated = _marked(stage(keep_min_max_versions(skewed)), True)
    loan_sizes = summarize(preaggregated, ["cust"], size="count(*)")
    oversized_loans = stage(
        project_columns(loan_sizes.filter(f"size > {MAX_LOAN_ROWS}"), "cust")
    )
    if oversized_loans.isEmpty():
        return [
            _assign_verdicts(
                partition_and_fill_units(union_by_name(non_skewed, preaggregated))
            )
        ]
    within_limit, oversized = _split_by_loans(
        preaggregated, broadcast_if_small(oversized_loans)
    )
    return [
        _assign_verdicts(
            partition_and_fill_units(union_by_name(non_skewed, within_limit))
        ),
        _assign_verdicts(_fill_units_by_join(oversized, *fallback_cols)),
    ]


def filter_accepted_rows(classified: DataFrame) -> DataFrame:
    """Return the book: the rows that `classify_snapshots` accepted, with the 14 snapshot columns."""
    return project_columns(classified.filter("verdict = 'accepted'"), *SNAPSHOT_SCHEMA)


def get_accepted_snapshots(
    snapshots: DataFrame, profile: SnapshotProfile | None = None
) -> DataFrame:
    """Validate and deduplicate raw snapshots into a book."""
    return filter_accepted_rows(classify_snapshots(snapshots, profile))


def get_accepted_period(
    snapshots: DataFrame, profile: SnapshotProfile | None = None
) -> Period:
    """Return the period of the accepted snapshots, validating only if the profile is inconclusive."""
    profile = profile or profile_snapshots(snapshots)
    return profile.period or compute_period(get_accepted_snapshots(snapshots, profile))


def get_latest_accepted_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the book's latest month. Earlier rows are read only to fill null units."""
    last_month = get_accepted_period(snapshots).last
    with_units = _fill_units_by_join(_filter_valid_keys(snapshots))
    return get_accepted_snapshots(
        stage(filter_to_period(with_units, Period(last_month, last_month)))
    )


def get_rejected_rows(snapshots: DataFrame, classified: DataFrame) -> DataFrame:
    """Return each distinct rejected row as received, with its `reason` and number of `copies`."""
    conflicts = stage(
        derive_columns(classified.filter("verdict = 'conflict'"), unit="sent_unit")
    )
    invalid_key_rows = project_columns(
        snapshots.filter(f"{HAS_VALID_KEY} IS NOT TRUE"), *SNAPSHOT_SCHEMA
    )
    rejected = invalid_key_rows.union(
        project_columns(conflicts.filter("NOT condensed"), *SNAPSHOT_SCHEMA)
    )
    if not (
        skewed_conflicts := project_columns(
            conflicts.filter("condensed"), *SNAPSHOT_KEY
        )
    ).isEmpty():
        conflict_keys = materialize_lookup(skewed_conflicts.distinct())
        rejected = rejected.union(
            null_safe_join(
                _filter_valid_keys(snapshots), conflict_keys, SNAPSHOT_KEY, "semi"
            )
        )
    reason = (
        f"if(cust IS NULL, 'no_account', if({VALID_MONTH}, 'conflict', 'bad_month'))"
    )
    return summarize(
        derive_columns(rejected, reason=reason),
        [*SNAPSHOT_SCHEMA, "reason"],
        copies="count(*)",
    )


def keep_min_max_versions(rows: DataFrame) -> DataFrame:
    """Keep the min and max `version`, grouped by all other columns. These suffice to detect conflicts."""
    key_cols = [name for name in rows.columns if name != "version"]
    bounds = summarize(rows, key_cols, low="min(version)", high="max(version)")
    return project_columns(
        bounds,
        *key_cols,
        version="explode(if(low = high, array(low), array(low, high)))",
    )


def _filter_valid_keys(snapshots: DataFrame) -> DataFrame:
    return enforce_schema(snapshots, SNAPSHOT_SCHEMA, "snapshots").filter(HAS_VALID_KEY)


def _split_by_loans(
    rows: DataFrame, loans: list[int] | DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (unmatched, matched) by whether their `cust` is in `loans`."""
    if isinstance(loans, DataFrame):
        return rows.join(loans, "cust", "anti"), rows.join(loans, "cust", "semi")
    predicate = f"cust IN ({', '.join(map(str, loans))})"
    return rows.filter(f"NOT {predicate}"), rows.filter(predicate)


def _marked(rows: DataFrame, condensed: bool) -> DataFrame:
    """Nest the `condensed` flag in `version`, where it is never pruned, so all consumers reuse one shuffle."""
    return rows.withColumn(
        "version", col("version").withField("condensed", lit(condensed))
    )


def _assign_verdicts(
    with_units: DataFrame, condensed: str = "version.condensed"
) -> DataFrame:
    flagged = derive_columns(
        with_units,
        is_repeat=f"lag({SNAPSHOT_MONTH}) {ACCOUNT_WINDOW} <=> {SNAPSHOT_MONTH}",
        agreed=f"min(version) {SAME_MONTH_WINDOW} = max(version) {SAME_MONTH_WINDOW}",
    )
    return project_columns(
        flagged.filter("NOT (agreed AND is_repeat)"),
        *(
            name if name in SNAPSHOT_KEY else f"version.{name}"
            for name in SNAPSHOT_SCHEMA
        ),
        "sent_unit",
        condensed=condensed,
        verdict="if(agreed, 'accepted', 'conflict')",
    )


def _resolve_units(rows: DataFrame, *fallback_cols: str) -> DataFrame:
    unit_expr = f"coalesce({', '.join(['unit', *fallback_cols, 'first_unit'])})"
    return derive_columns(rows, sent_unit="unit", unit=unit_expr).drop("first_unit")


def _fill_units_by_window(rows: DataFrame, *fallback_cols: str) -> DataFrame:
    """Fill null units with the loan's earliest unit. Each loan is processed in a single task."""
    first_unit_expr = """
        first(unit, true) OVER (
            PARTITION BY cust ORDER BY year, mth, unit
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
        )"""
    return _resolve_units(
        derive_columns(rows, first_unit=first_unit_expr), *fallback_cols
    )


def _fill_units_by_join(rows: DataFrame, *fallback_cols: str) -> DataFrame:
    """Fill null units for loans of any size, shuffling only aggregates and rows with a null unit."""
    loans = summarize(
        summarize(rows, ACCOUNT_KEY, since=f"min({SNAPSHOT_MONTH})"),
        ["cust"],
        earliest="min(struct(since, unit)) FILTER (WHERE unit IS NOT NULL)",
        needs_unit="bool_or(unit IS NULL)",
    )
    first_units = project_columns(
        loans.filter("needs_unit"), "cust", first_unit="earliest.unit"
    )
    null_unit_rows = null_safe_join(
        rows.filter("unit IS NULL"), first_units, ["cust"], "left"
    )
    return _resolve_units(
        union_by_name(rows.filter("unit IS NOT NULL"), null_unit_rows), *fallback_cols
    )
