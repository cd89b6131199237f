"""Test model datasets against brute-force references, holdout error, and data leakage."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from loanflow.models import anomalies, challenger, forecasts, segments
from loanflow.operators.calendar import compute_period, with_month
from loanflow.operators.frames import derive_columns
from loanflow.operators.movements import MOVEMENT_COLUMNS
from loanflow.queries import models
from loanflow.queries.catalog import all_queries, load_reference_sql
from loanflow.queries.inputs import read_book_and_period
from loanflow.sources.tables import read_source
from tests.support import (
    assert_same_table,
    make_dataframe,
    run_sql,
    make_snapshot,
    snapshots,
)

# Labeled examples for each model. `age` is the number of months before the latest month.
IMPAIRMENT_CASES_SQL = f"""
    SELECT
        account, date, ctgy_cl, ctgy_cl AS peer, datediff('month', date, max(date) OVER ()) AS age,
        bool_or(ctgy_cl IN (3, 5))
            OVER (PARTITION BY account ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING)
            AS impaired
    FROM ({load_reference_sql("opening_balances")})
    QUALIFY bal_cl > 0 AND ctgy_cl IN (1, 2, 4)"""
REPAYMENT_CASES_SQL = f"""
    SELECT
        cust, unit, date, 0 AS peer, datediff('month', date, max(date) OVER ()) AS age,
        count(*) FILTER (bal = 0) OVER soon > 0 AND count(*) FILTER (wof <> 0) OVER soon = 0
            AS repaid
    FROM ({load_reference_sql("dated_snapshots")})
    WINDOW soon AS (
        PARTITION BY cust, unit ORDER BY date
        RANGE BETWEEN INTERVAL 1 MONTH FOLLOWING AND INTERVAL 6 MONTH FOLLOWING
    )
    QUALIFY type = 'term' AND bal > 0"""
COVERAGE_CASES_SQL = f"""
    SELECT
        cust, unit, stage, coalesce(stage, -1) AS peer,
        datediff('month', date, max(date) OVER ()) AS age,
        if(ecl IS NULL, NULL, least(greatest(-ecl::DOUBLE / bal::DOUBLE, 0), 1)) AS coverage
    FROM ({load_reference_sql("dated_snapshots")})
    QUALIFY bal > 0"""

# Per query: the SQL for its examples, the age of the test month, the minimum age of a training
# example, and the exponent of its error metric.
FORECASTS = {
    "impairment_model": (IMPAIRMENT_CASES_SQL, 12, 24, 2),
    "final_repayment_model": (REPAYMENT_CASES_SQL, 6, 12, 2),
    "coverage_challenger_model": (COVERAGE_CASES_SQL, 0, 1, 1),
}

LIMIT_USAGE_SQL = f"""
    SELECT
        cust, unit, avg(use) AS mean_use, max(use) - min(use) AS use_range,
        avg((use = 0)::INT) AS idle_share
    FROM (
        SELECT cust, unit, least(greatest(bal::DOUBLE / credit_limit::DOUBLE, 0), 1) AS use
        FROM ({load_reference_sql("accepted_snapshots")}) JOIN loan_accounts USING (cust)
        WHERE type = 'rvlv' AND bal IS NOT NULL AND credit_limit > 0
    )
    GROUP BY ALL
    HAVING count(*) >= 6"""


def evaluate_on_holdout(spark, book_dir, output_dir, query):
    """Verify a model's test set and reported metrics, and return the model and baseline errors."""
    cases_sql, test_age, min_train_age, exponent = FORECASTS[query]
    result = all_queries()[query](spark, book_dir, str(output_dir)).toArrow()
    *_, label_col, prediction_col = result.column_names
    test_set = run_sql(book_dir, f"FROM ({cases_sql}) WHERE age = {test_age}")
    assert_same_table(
        result.drop_columns(prediction_col), test_set.select(result.column_names[:-1])
    )

    result = result.to_pandas()
    test_set = test_set.to_pandas()
    train_set = run_sql(
        book_dir, f"FROM ({cases_sql}) WHERE age >= {min_train_age}"
    ).to_pandas()
    baseline = test_set.peer.map(train_set.groupby("peer")[label_col].mean()).fillna(
        train_set[label_col].mean()
    )
    model_error = (
        (result[prediction_col] - result[label_col]).abs() ** exponent
    ).mean()
    baseline_error = ((baseline - test_set[label_col]).abs() ** exponent).mean()
    assert result[prediction_col].between(0, 1).all()
    reported_metrics = spark.read.parquet(f"{output_dir}/errors").first()
    assert tuple(reported_metrics) == pytest.approx(
        (test_set[label_col].count(), model_error, baseline_error)
    )
    assert PipelineModel.load(f"{output_dir}/model").stages
    return model_error, baseline_error


@pytest.mark.parametrize("query", FORECASTS)
def test_model_beats_baseline_on_holdout_month(spark, data_dir, tmp_path, query):
    model_error, baseline_error = evaluate_on_holdout(
        spark, f"{data_dir}/sf0.1", tmp_path, query
    )
    assert model_error < baseline_error


@pytest.mark.parametrize("query", FORECASTS)
def test_model_scores_every_test_example_in_messy_data(
    spark, messy_book, tmp_path, query
):
    evaluate_on_holdout(spark, messy_book, tmp_path, query)


@pytest.mark.parametrize(
    ("model", "hidden_months", "altered"),
    [
        (forecasts.impairment_forecast, 12, ("gca", "bal", "ecl")),
        (forecasts.repayment_forecast, 6, ("gca", "bal", "ecl", "stage")),
        (challenger.coverage_challenger, 1, ("ecl", "pryr", "prlt")),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, sample_book, tmp_path, model, hidden_months, altered
):
    snapshots_df, period = read_book_and_period(spark, sample_book)
    accounts_df = read_source(spark, sample_book, "loan_accounts")
    is_future = f"month_id > {period.last - hidden_months}"
    altered_df = derive_columns(
        with_month(snapshots_df),
        **{name: f"if({is_future}, 3, {name})" for name in altered},
    )
    original_scores, altered_scores = (
        model(df, period, accounts_df, f"{tmp_path}/{n}").scored.drop("label").toArrow()
        for n, df in enumerate([snapshots_df, altered_df])
    )
    assert original_scores.num_rows
    assert_same_table(original_scores, altered_scores)


@pytest.mark.parametrize(
    "model",
    [
        forecasts.impairment_forecast,
        forecasts.repayment_forecast,
        challenger.coverage_challenger,
    ],
)
def test_model_fits_single_constant_loan_without_master_data(spark, tmp_path, model):
    snapshots_df = snapshots(spark, [make_snapshot(mth) for mth in range(1, 26)])
    result = model(
        snapshots_df,
        compute_period(snapshots_df),
        make_dataframe(spark, "loan_accounts", []),
        str(tmp_path),
    )
    assert [row.estimate for row in result.scored.collect()] == [0]


@pytest.mark.parametrize("book", ["sample", "messy"])
def test_segments_are_compact_clusters_of_eligible_accounts(
    spark, data_dir, messy_book, book
):
    book_dir = messy_book if book == "messy" else f"{data_dir}/sf0.01"
    result = models.revolver_segments(spark, book_dir).toArrow()
    assert_same_table(
        result.drop_columns("segment"), run_sql(book_dir, LIMIT_USAGE_SQL)
    )

    points = np.column_stack([result[feature] for feature in segments.USAGE_FEATURES])
    labels = result["segment"].to_numpy()
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.65 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("distinct", [1, 3, 4, 5])
def test_uses_as_many_segments_as_distinct_points_allow(spark, distinct):
    points = [(0.5, 0.0, 0.0)] * 500 + [
        (0.5 + n * 1e-9, 0.0, 0.0) for n in range(1, distinct)
    ]
    usage_df = make_dataframe(
        spark, dict.fromkeys(segments.USAGE_FEATURES, "double"), points
    )
    assignments = segments.with_segments(usage_df).distinct().collect()
    assert len(assignments) == distinct
    assert {row.segment for row in assignments} == set(range(min(distinct, 4)))


def test_injected_anomalies_rank_first(spark, tmp_path):
    rng, rows = random.Random(4), {}
    for cust in range(60):
        bal = 10 ** rng.randint(4, 8)
        for mth in range(1, 9):
            bal = round(bal * rng.uniform(0.96, 0.98))
            rows[cust, mth] = make_snapshot(mth, bal, cust=cust)
    rows[7, 8] |= {"gca": 50, "bal": 50}
    rows[9, 8] |= {"ecl": -500}
    snapshots_df = snapshots(spark, list(rows.values()))
    top_df = anomalies.rank_anomalies(
        snapshots_df, compute_period(snapshots_df), str(tmp_path)
    ).where("rank <= 2")
    assert {(row.cust, row.date) for row in top_df.collect()} == {
        ("7_10", date(2024, 8, 1)),
        ("9_10", date(2024, 8, 1)),
    }


def test_anomaly_scores_match_reference_implementation(spark, messy_book):
    wide = (
        run_sql(messy_book, load_reference_sql("wide_movements"))
        .to_pandas()
        .set_index(["cust", "date"])
    )
    movements = (
        wide.loc[wide.ctgy_op.notna(), list(MOVEMENT_COLUMNS)].astype(float).fillna(0)
    )
    movements = movements[(movements != 0).any(axis=1)]
    positions = (
        wide.loc[movements.index].filter(regex="^(gca|bal|ecl)_(op|cl)$").astype(float)
    )
    exposure = positions.abs().max(axis=1).clip(lower=0.01)
    log_ratios = np.log(movements[movements != 0].abs().div(exposure, axis=0))
    expected = {}
    for _, peers in log_ratios.groupby(np.sign(movements).apply(tuple, axis=1)):
        variance = (len(peers) * peers.var(ddof=0) + anomalies.PRIOR_VARIANCE) / (
            len(peers) + 1
        )
        squared_z_scores = (peers - peers.mean()) ** 2 / (
            variance + anomalies.MIN_VARIANCE
        )
        expected |= (
            squared_z_scores.sum(axis=1) / 2 - np.log(len(peers) / len(log_ratios))
        ).to_dict()

    ranked = sorted(models.movement_anomaly_scores(spark, messy_book).collect())
    assert [row.rank for row in ranked] == list(range(1, len(expected) + 1))
    assert ranked == sorted(ranked, key=lambda row: (-row.score, row.cust, row.date))
    assert {(row.cust, row.date): row.score for row in ranked} == pytest.approx(
        expected, abs=1e-5
    )
