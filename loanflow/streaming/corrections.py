"""Maintain the latest correction for each account-month from a feed with redeliveries."""

from pyspark.sql import DataFrame, SparkSession

from loanflow.operators import corrections
from loanflow.operators.frames import derive_columns, null_safe_join, project_columns
from loanflow.schemas import CORRECTION_SCHEMA, SNAPSHOT_KEY, UNUSABLE_CORRECTION_SCHEMA
from loanflow.sources.incremental import KeyedTable, Log, PartedTable
from loanflow.streaming.job import StreamJob


class CurrentCorrections(StreamJob):
    """Upserts the latest correction for each key and its `versions` count into `current`.

    Deletes are kept as tombstones, so an older, late-arriving upsert cannot restore the snapshot.
    `received` is a deduplicated log of valid corrections; the rest are quarantined in `unusable`.
    """

    feeds = ("snapshot_corrections",)

    def __init__(self, spark: SparkSession, output_dir: str, **sizing):
        super().__init__(spark, output_dir, **sizing)
        received_table = PartedTable(
            spark, f"{output_dir}/received", CORRECTION_SCHEMA, buckets=self.buckets
        )
        self.received = Log(received_table)
        self.quarantine = KeyedTable(
            spark,
            f"{output_dir}/unusable",
            UNUSABLE_CORRECTION_SCHEMA,
            ["correction_id"],
        )
        schema = {**CORRECTION_SCHEMA, "versions": "bigint"}
        self.current = KeyedTable(
            spark, f"{output_dir}/current", schema, SNAPSHOT_KEY, buckets=self.buckets
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.upsert(batch_id, corrections.unusable(batch_df))
        valid_df = corrections.usable(batch_df)
        affected_buckets = self.buckets.touched_by(valid_df)
        new_df = self.received.append_unseen(
            batch_id, valid_df, ["correction_id"], affected_buckets
        )
        current_df = self.current.read(batch_id, affected_buckets)
        matched_df = null_safe_join(
            current_df, project_columns(new_df, *SNAPSHOT_KEY), SNAPSHOT_KEY, "semi"
        )
        candidates_df = derive_columns(new_df, versions="1L").unionByName(matched_df)
        self.current.upsert(
            batch_id, corrections.winners(candidates_df, versions="sum(versions)")
        )

    def result(self) -> DataFrame:
        return self.current.read()
