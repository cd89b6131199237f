"""Match reported write-offs to their approvals, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loanflow.operators.frames import derive_columns, project_columns
from loanflow.schemas import ACCOUNT_KEY, MONEY_TYPE, SOURCE_SCHEMAS, Schema
from loanflow.sources.incremental import KeyedTable, Log, PartedTable
from loanflow.streaming.job import StreamJob

APPROVAL_VALIDITY_DAYS = 60

REPORT_SCHEMA: Schema = {
    name: SOURCE_SCHEMAS["loan_snapshots"][name]
    for name in ("cust", "unit", "year", "mth", "wof", "loaded_at")
}
MATCH_SCHEMA: Schema = {
    **REPORT_SCHEMA,
    "approval_id": "bigint",
    "approved_amount": MONEY_TYPE,
}
EVENT_SCHEMA: Schema = {**REPORT_SCHEMA, **SOURCE_SCHEMAS["write_off_approvals"]}


class WriteOffMatcher(StreamJob):
    """Maintains `matches`: each report left-joined to its approvals from the preceding 60 days.

    A stream-stream outer join would require a watermark. Instead, each batch is joined to `events`,
    a deduplicated log of both feeds, and a late approval retracts its report's unmatched row.
    """

    feeds = ("loan_snapshots", "write_off_approvals")

    def __init__(self, spark: SparkSession, output_dir: str, **sizing):
        super().__init__(spark, output_dir, **sizing)
        self.events = Log(
            PartedTable(
                spark, f"{output_dir}/events", EVENT_SCHEMA, buckets=self.buckets
            )
        )
        self.matches = KeyedTable(
            spark,
            f"{output_dir}/matches",
            MATCH_SCHEMA,
            [*REPORT_SCHEMA, "approval_id"],
        )

    def source(self, snapshot_folder: str, approval_folder: str) -> DataFrame:
        snapshots_df = self.read_feed(snapshot_folder, "loan_snapshots")
        approvals_df = self.read_feed(approval_folder, "write_off_approvals")
        reports_df = project_columns(snapshots_df.filter("wof > 0"), *REPORT_SCHEMA)
        events_df = reports_df.unionByName(
            approvals_df.filter("unit IS NOT NULL"), allowMissingColumns=True
        )
        return events_df.filter("cust IS NOT NULL")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_buckets = self.buckets.touched_by(batch_df)
        prior_events_df = self.events.read(batch_id, affected_buckets)
        new_events_df = self.events.append_unseen(
            batch_id, batch_df, self.matches.key, affected_buckets
        )
        new_reports_df = _join_reports_to_approvals(
            new_events_df, prior_events_df.unionByName(new_events_df), "left"
        )
        late_matches_df = _join_reports_to_approvals(
            prior_events_df, new_events_df, "inner"
        )
        inserts_df = derive_columns(
            new_reports_df.unionByName(late_matches_df),
            deleted="false",
            replaces="false",
        )
        matched_reports_df = project_columns(late_matches_df, *REPORT_SCHEMA).distinct()
        deletes_df = derive_columns(matched_reports_df, deleted="true", replaces="true")
        self.matches.merge(
            batch_id, inserts_df.unionByName(deletes_df, allowMissingColumns=True)
        )

    def result(self) -> DataFrame:
        return self.matches.read()


def _join_reports_to_approvals(
    report_events_df: DataFrame, approval_events_df: DataFrame, how: str
) -> DataFrame:
    """Join the reports in `report_events_df` to the approvals in `approval_events_df`.

    This range join uses time bins as wide as the approval validity period. Each approval is
    exploded into its own bin and the next, so a report is only compared with approvals close in time.
    """

    def time_bin_expr(timestamp_col: str) -> str:
        return f"floor(unix_date(CAST({timestamp_col} AS date)) / {APPROVAL_VALIDITY_DAYS})"

    reports_df = project_columns(
        report_events_df.filter("approval_id IS NULL"),
        *REPORT_SCHEMA,
        span=time_bin_expr("loaded_at"),
    )
    approvals_df = project_columns(
        approval_events_df.filter("approval_id IS NOT NULL"),
        "approval_id",
        "approved_at",
        **{f"approved_{name}": name for name in (*ACCOUNT_KEY, "amount")},
        approved_span=f"explode(sequence({time_bin_expr('approved_at')}, {time_bin_expr('approved_at')} + 1))",
    )
    join_condition = f"""
        cust = approved_cust AND unit = approved_unit AND span = approved_span
        AND approved_at BETWEEN loaded_at - INTERVAL {APPROVAL_VALIDITY_DAYS} DAYS AND loaded_at"""
    return project_columns(
        reports_df.join(approvals_df, expr(join_condition), how), *MATCH_SCHEMA
    )
