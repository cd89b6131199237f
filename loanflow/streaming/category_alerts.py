"""Alert on disclosure category changes, and update or delete alerts when history is restated."""

from pyspark.sql import DataFrame, SparkSession

from loanflow.functions.months import first_day
from loanflow.operators.frames import project_columns
from loanflow.operators.panel import build_reported_panel
from loanflow.operators.validation import filter_accepted_rows
from loanflow.schemas import MONEY_TYPE, Schema
from loanflow.sources.incremental import KeyedTable
from loanflow.streaming.loan_history import LoanHistoryJob

ALERT_SCHEMA: Schema = {
    "account": "string",
    "date": "date",
    "previous_date": "date",
    "ctgy_from": "int",
    "ctgy_to": "int",
    "gca": MONEY_TYPE,
    "ecl": MONEY_TYPE,
}


class CategoryAlerts(LoanHistoryJob):
    """Maintains `alerts`: account-months whose category changed since the last reported month."""

    def __init__(self, spark: SparkSession, output_dir: str, **sizing):
        super().__init__(spark, output_dir, **sizing)
        schema = {"cust": "bigint", **ALERT_SCHEMA}
        key_columns = ["account", "date"]
        self.alerts = KeyedTable(
            spark, f"{output_dir}/alerts", schema, key_columns, buckets=self.buckets
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        ingested = self.take_in(batch_df, batch_id)
        panel_df = build_reported_panel(
            filter_accepted_rows(ingested.screened), carried=ingested.carried
        )
        alerts_df = project_columns(
            panel_df.filter("month_before IS NOT NULL AND ctgy_cl <> ctgy_before"),
            *("cust", "account", "date", "gca", "ecl"),
            previous_date=first_day("month_before"),
            ctgy_from="ctgy_before",
            ctgy_to="ctgy_cl",
        )
        restated_loans_df, affected_buckets = ingested.restated
        existing_alerts_df = self.alerts.read(batch_id, affected_buckets).join(
            restated_loans_df, "cust", "semi"
        )
        self.alerts.merge(batch_id, self.alerts.compare(existing_alerts_df, alerts_df))

    def result(self) -> DataFrame:
        return project_columns(self.alerts.read(), *ALERT_SCHEMA)
