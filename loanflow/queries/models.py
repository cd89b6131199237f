"""Machine learning queries. Each forecast also saves its `model` and its test `errors`."""

from pyspark.sql import DataFrame, SparkSession

from loanflow.models import anomalies, challenger, forecasts, segments
from loanflow.operators.frames import project_columns
from loanflow.queries.inputs import read_book_and_period, read_book
from loanflow.sources.tables import read_source
from loanflow.sources.workspace import new_run_path


def impairment_model(
    spark: SparkSession, book_dir: str, output_dir: str = ""
) -> DataFrame:
    """Predict the probability of impairment within twelve months on an out-of-time test set."""
    output_dir = output_dir or new_run_path(spark, "impairment-model")
    accounts = read_source(spark, book_dir, "loan_accounts")
    book, period = read_book_and_period(spark, book_dir)
    predictions = forecasts.impairment_forecast(
        book, period, accounts, output_dir
    ).scored
    return project_columns(
        predictions,
        "account",
        "date",
        "ctgy_cl",
        impaired="label = 1",
        probability="estimate",
    )


def final_repayment_model(
    spark: SparkSession, book_dir: str, output_dir: str = ""
) -> DataFrame:
    """Predict the probability of term loan payoff within six months on an out-of-time test set."""
    output_dir = output_dir or new_run_path(spark, "repayment-model")
    accounts = read_source(spark, book_dir, "loan_accounts")
    book, period = read_book_and_period(spark, book_dir)
    predictions = forecasts.repayment_forecast(
        book, period, accounts, output_dir
    ).scored
    return project_columns(
        predictions, "cust", "unit", "date", repaid="label = 1", probability="estimate"
    )


def coverage_challenger_model(
    spark: SparkSession, book_dir: str, output_dir: str = ""
) -> DataFrame:
    """Compare the latest month's reported coverage with an independent model's prediction."""
    output_dir = output_dir or new_run_path(spark, "coverage-model")
    accounts = read_source(spark, book_dir, "loan_accounts")
    book, period = read_book_and_period(spark, book_dir)
    predictions = challenger.coverage_challenger(
        book, period, accounts, output_dir
    ).scored
    return project_columns(
        predictions, "cust", "unit", "stage", coverage="label", predicted="estimate"
    )


def revolver_segments(spark: SparkSession, book_dir: str) -> DataFrame:
    """Cluster revolving loans into four segments by credit limit utilization."""
    accounts = read_source(spark, book_dir, "loan_accounts")
    return segments.with_segments(
        segments.compute_limit_utilization(read_book(spark, book_dir), accounts)
    )


def movement_anomaly_scores(
    spark: SparkSession, book_dir: str, output_dir: str = ""
) -> DataFrame:
    """Rank account-months by the anomaly score of their movements."""
    output_dir = output_dir or new_run_path(spark, "anomaly-model")
    book, period = read_book_and_period(spark, book_dir)
    return anomalies.rank_anomalies(book, period, output_dir)
