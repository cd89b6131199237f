"""Provisional month-end totals, updated incrementally as snapshots arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanflow.functions.amounts import total
from loanflow.operators.calendar import with_month
from loanflow.operators.frames import (
    derive_columns,
    null_safe_join,
    project_columns,
    summarize,
)
from loanflow.operators.sizing import BYTES_PER_TASK
from loanflow.operators.validation import HAS_VALID_KEY
from loanflow.schemas import MONEY_TOTAL_TYPE, SNAPSHOT_SCHEMA, Schema
from loanflow.session import configured, temporary_conf_defaults
from loanflow.sources.incremental import KeyedTable
from loanflow.streaming.job import StreamJob

GROUP_KEY_SCHEMA: Schema = {
    "date": "date",
    "unit": "bigint",
    "ccy": "string",
    "stage": "int",
}
AMOUNT_COLUMNS = ("gca", "ecl", "wof")
METRICS_SCHEMA: Schema = {
    "snapshots": "bigint",
    **dict.fromkeys(AMOUNT_COLUMNS, MONEY_TOTAL_TYPE),
}

# State retains every distinct snapshot, so store it on disk rather than on the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Each state partition aggregates its entire share of a batch; a larger share would force a sort.
BATCH_BYTES_PER_BUCKET = BYTES_PER_TASK


class ClosingTotals(StreamJob):
    """Maintains `totals` by month, unit, currency and stage as reported.

    Redelivered rows are deduplicated no matter how late they arrive. Conflicting rows are all
    counted because the totals are provisional. Previously seen rows are held in the Spark state
    store, with one partition per bucket.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str, **sizing):
        super().__init__(spark, output_dir, **sizing)
        batch_bytes_limit = self.buckets.count * BATCH_BYTES_PER_BUCKET
        self.max_batch_bytes = min(self.max_batch_bytes, batch_bytes_limit)
        self.totals = KeyedTable(
            spark,
            f"{output_dir}/totals",
            {**GROUP_KEY_SCHEMA, **METRICS_SCHEMA},
            list(GROUP_KEY_SCHEMA),
        )

    def source(self, folder: str) -> DataFrame:
        """Deduplicate snapshots, emitting each in the micro-batch where it first appears.

        Uses an aggregation because, unlike `dropDuplicates`, it merges duplicates before the shuffle.
        """
        snapshots_df = self.read_feed(folder, "loan_snapshots").filter(HAS_VALID_KEY)
        deduplicated_df = summarize(
            derive_columns(snapshots_df, batch_time="current_timestamp()"),
            list(SNAPSHOT_SCHEMA),
            is_new="min(batch_time) = max(batch_time)",
        )
        return deduplicated_df.filter("is_new")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.totals.has(batch_id):
            # Spark commits a batch's state only if the batch is fully consumed.
            batch_df.count()
            return
        amount_aggs = {column: total(column) for column in AMOUNT_COLUMNS}
        batch_totals_df = summarize(
            with_month(batch_df),
            list(GROUP_KEY_SCHEMA),
            snapshots="count(*)",
            **amount_aggs,
        )
        stored_totals_df = project_columns(
            self.totals.read(),
            *GROUP_KEY_SCHEMA,
            stored=f"struct({', '.join(METRICS_SCHEMA)})",
        )
        updated_totals_df = derive_columns(
            null_safe_join(
                batch_totals_df, stored_totals_df, list(GROUP_KEY_SCHEMA), "left"
            ),
            **{
                metric: f"{metric} + coalesce(stored.{metric}, 0)"
                for metric in METRICS_SCHEMA
            },
        )
        self.totals.upsert(batch_id, updated_totals_df)

    def result(self) -> DataFrame:
        return self.totals.read()

    def start(self, *inputs: str, every: str | None = None) -> StreamingQuery:
        state_partition_conf = {"spark.sql.shuffle.partitions": str(self.buckets.count)}
        with temporary_conf_defaults(self.spark, ROCKSDB_STATE_CONF), configured(
            self.spark, state_partition_conf
        ):
            return super().start(*inputs, every=every)
