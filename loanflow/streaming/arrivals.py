"""Monitor each unit's snapshot deliveries as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from loanflow.functions.months import is_on_time
from loanflow.operators.frames import derive_columns, summarize
from loanflow.schemas import Schema
from loanflow.sources.incremental import KeyedTable
from loanflow.streaming.job import StreamJob

COUNT_EXPRS = {
    "total_rows": "count(*)",
    "undated_rows": f"count_if({is_on_time()} IS NULL)",
    "late_rows": f"count_if(NOT {is_on_time()})",
}
DELIVERY_SCHEMA: Schema = {
    "unit": "bigint",
    "first_loaded": "timestamp_ntz",
    "last_loaded": "timestamp_ntz",
    **dict.fromkeys(COUNT_EXPRS, "bigint"),
}


class ArrivalMonitor(StreamJob):
    """Sessionizes each unit's rows into `deliveries` with a 24-hour gap, including open sessions.

    Rows from the same day always share a session, so each batch is pre-aggregated to one span per
    unit and day before merging with stored deliveries. A late span can extend a delivery or merge two.
    """

    def __init__(self, spark: SparkSession, output_dir: str, **sizing_options):
        super().__init__(spark, output_dir, **sizing_options)
        self.deliveries = KeyedTable(
            spark, f"{output_dir}/deliveries", DELIVERY_SCHEMA, ["unit", "first_loaded"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        daily_spans = summarize(
            derive_columns(batch, day="CAST(loaded_at AS date)"),
            ["unit", "day"],
            first_loaded="min(loaded_at)",
            last_loaded="max(loaded_at)",
            **COUNT_EXPRS,
        )
        stored = self.deliveries.read(before=batch_id)
        merged = _merge_spans(stored.unionByName(daily_spans.drop("day")))
        self.deliveries.merge(batch_id, self.deliveries.compare(stored, merged))

    def result(self) -> DataFrame:
        return self.deliveries.read()


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = "PARTITION BY unit ORDER BY first_loaded"
    prev_max_end = f"max(last_loaded) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    spans = derive_columns(
        spans, after_pause=f"first_loaded > {prev_max_end} + INTERVAL 24 HOURS"
    )
    return summarize(
        derive_columns(spans, delivery=f"count_if(after_pause) OVER ({window_spec})"),
        ["unit", "delivery"],
        first_loaded="min(first_loaded)",
        last_loaded="max(last_loaded)",
        **{column: f"sum({column})" for column in COUNT_EXPRS},
    )
