"""Fit a model on earlier months, score a later one, and compare it with a naive baseline."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from loanflow.functions.amounts import clamp, safe_divide
from loanflow.functions.codes import SECTORS, normalize_sector
from loanflow.operators.frames import (
    derive_columns,
    null_safe_join,
    project_columns,
    summarize,
)
from loanflow.sources.folders import claim
from loanflow.sources.tables import store

SQUARED_ERROR = "pow({} - label, 2)"
ABSOLUTE_ERROR = "abs({} - label)"

COVERAGE = clamp(safe_divide("-ecl", "bal"))

# Master data features. These require the columns added by `with_master_data`.
LOAN_FEATURES = {
    **{f"is_{sector}": f"counterparty = '{sector}'" for sector in SECTORS},
    "rate": clamp("interest_rate"),
    "rate_unknown": "interest_rate IS NULL",
    "limit_used": clamp(safe_divide("bal", "credit_limit")),
    "limit_unknown": "credit_limit IS NULL",
    "guaranteed": "guarantor_id IS NOT NULL",
}


class Evaluation(NamedTuple):
    """The test cases with their `estimate`, and one row of model and baseline error metrics."""

    scored: DataFrame
    errors: DataFrame


def with_master_data(cases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join each loan's master data, leaving nulls for unmatched loans."""
    return derive_columns(
        cases.join(accounts, "cust", "left"), counterparty=normalize_sector()
    )


def build_classifier() -> Estimator:
    """Build a lightly regularised logistic regression, which gives calibrated probabilities."""
    return LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=50, tol=1e-5, probabilityCol="chances"
    )


def build_regressor() -> Estimator:
    """Build a lightly regularised linear regression, solved in one pass over the data."""
    return LinearRegression(solver="normal", regParam=1e-6)


def train_and_evaluate(
    cases: DataFrame,
    output_dir: str,
    *,
    shown: Sequence[str],
    features: Mapping[str, str],
    estimator: Estimator,
    baseline_group: str,
    loss: str,
) -> Evaluation:
    """Train on a `label` between 0 and 1 and predict it for the cases marked `is_test`.

    Null features are imputed as 0. The baseline predicts the mean training label of each case's
    `baseline_group`. Writes `cases`, `model`, `scored` (the `shown` columns and the estimate) and
    `errors`. If the training set is empty, no model is fitted and nothing is scored.
    """
    feature_exprs = {
        name: f"nvl(CAST({expr} AS double), 0)" for name, expr in features.items()
    }
    cases = project_columns(
        cases,
        *shown,
        "is_test",
        label="double(label)",
        peer=baseline_group,
        **feature_exprs,
    )
    cases = store(cases, f"{output_dir}/cases")
    training = cases.filter("NOT is_test AND label IS NOT NULL")
    test = cases.filter("is_test")

    if training.isEmpty():
        scored = derive_columns(test.filter("false"), prediction="0D")
    else:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        model_dir = claim(cases.sparkSession, f"{output_dir}/model")
        Pipeline(stages=[assembler, estimator]).fit(training).write().overwrite().save(
            model_dir
        )
        scored = PipelineModel.load(model_dir).transform(test)
        if "chances" in scored.columns:
            scored = scored.withColumn("prediction", vector_to_array("chances")[1])
    scored = project_columns(
        scored, *shown, "label", "peer", estimate=clamp("prediction")
    )
    scored = store(scored, f"{output_dir}/scored")
    return Evaluation(
        scored,
        store(_compute_error_metrics(scored, training, loss), f"{output_dir}/errors"),
    )


def _compute_error_metrics(
    scored: DataFrame, training: DataFrame, loss: str
) -> DataFrame:
    peer_means = summarize(training, ["peer"], peer_mean="avg(label)")
    overall_mean = summarize(training, [], mean="avg(label)").scalar()
    return summarize(
        null_safe_join(scored, peer_means, ["peer"], "left").withColumn(
            "overall_mean", overall_mean
        ),
        [],
        test_cases="count(label)",
        model_error=f"avg({loss.format('estimate')})",
        baseline_error=f"avg({loss.format('coalesce(peer_mean, overall_mean)')})",
    )
