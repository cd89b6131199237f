"""Rank account-months by a joint anomaly score over their twenty movements.

A month's `pattern` encodes which movements are positive, negative or absent. The model consists of
the frequency of each pattern and, within it, a log-normal distribution of each movement's size
relative to the account's exposure, which makes currencies and loan sizes comparable. A month's
score is the negative log-probability of its pattern plus half the sum of the squared z-scores of
its sizes. An ordinary write-off therefore scores far below a unique pattern, or a common pattern
with an outlier amount.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from loanflow.operators.calendar import Period
from loanflow.operators.frames import (
    derive_columns,
    derive_without_pushdown,
    null_safe_join,
    project_columns,
    summarize,
)
from loanflow.operators.movements import MOVEMENT_COLUMNS, with_movements
from loanflow.operators.ordering import (
    sort_into_stable_partitions,
    with_global_row_number,
)
from loanflow.operators.panel import BALANCES, build_active_panel
from loanflow.sources.tables import store
from loanflow.sources.workspace import materialize_lookup

# One pseudo-observation with the prior variance prevents overfitting on rare patterns. The variance
# floor stops rounding differences from scoring as outliers among otherwise constant sizes.
PRIOR_VARIANCE = 1.0
MIN_VARIANCE = 0.05


def rank_anomalies(book: DataFrame, period: Period, output_dir: str) -> DataFrame:
    """Score and `rank` every account-month with a movement. Writes `cases` and `model`."""
    cases = store(extract_movement_patterns(book, period), f"{output_dir}/cases")
    model = store(fit_pattern_stats(cases), f"{output_dir}/model")
    return with_global_row_number(
        sort_into_stable_partitions(
            score(cases, model), [desc("score"), "cust", "date"]
        ),
        "rank",
    )


def extract_movement_patterns(book: DataFrame, period: Period) -> DataFrame:
    """Return the sign `pattern` and log relative `sizes` of each account-month with a movement.

    The base month is excluded.
    """
    balance_columns = [
        f"{balance}_{side}" for balance in BALANCES for side in ("op", "cl")
    ]
    exposure = f"double(greatest({', '.join(f'abs({name})' for name in balance_columns)}, 0.01))"
    account_months = with_movements(
        build_active_panel(book, period).filter("NOT is_base")
    )
    account_months = derive_without_pushdown(
        derive_columns(account_months, cust="account", exposure=exposure),
        amounts=f"CAST(array({', '.join(MOVEMENT_COLUMNS)}) AS array<double>)",
    )
    return project_columns(
        account_months.filter("exists(amounts, x -> x <> 0)"),
        "cust",
        "date",
        pattern="array_join(transform(amounts, x -> if(x > 0, '+', if(x < 0, '-', '.'))), '')",
        sizes="transform(filter(amounts, x -> x <> 0), x -> ln(abs(x) / exposure))",
    )


def fit_pattern_stats(cases: DataFrame) -> DataFrame:
    """Compute each pattern's frequency (`pattern_share`) and the mean and variance of each size."""
    size_stats = summarize(
        cases.selectExpr("pattern", "posexplode(sizes) AS (slot, size)"),
        ["pattern", "slot"],
        cases="count(*)",
        mean="avg(size)",
        variance=f"(count(*) * var_pop(size) + {PRIOR_VARIANCE}) / (count(*) + 1) + {MIN_VARIANCE}",
    )
    pattern_stats = summarize(
        size_stats,
        ["pattern"],
        cases="max(cases)",
        usual="sort_array(collect_list(struct(slot, mean, variance)))",
    )
    total_cases = summarize(cases, [], cases="count(*)").scalar()
    return derive_columns(
        pattern_stats.withColumn("pattern_share", col("cases") / total_cases),
        moving=f"filter(array{MOVEMENT_COLUMNS}, (name, at) -> substr(pattern, at + 1, 1) <> '.')",
    )


def score(cases: DataFrame, model: DataFrame) -> DataFrame:
    """Score the cases that the model was fitted on.

    `oddest_movement` is the movement with the largest squared z-score.
    """
    with_z_scores = derive_columns(
        null_safe_join(cases, materialize_lookup(model), ["pattern"], "inner"),
        squares="zip_with(sizes, usual, (size, norm) -> pow(size - norm.mean, 2) / norm.variance)",
    )
    return project_columns(
        with_z_scores,
        "cust",
        "date",
        score="round(aggregate(squares, -ln(pattern_share), (so_far, z2) -> so_far + z2 / 2), 6)",
        pattern_share="pattern_share",
        oddest_movement="moving[array_position(squares, array_max(squares)) - 1]",
    )
