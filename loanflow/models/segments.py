"""Behavioural segments of revolving loans, for collective allowance assessment."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from loanflow.functions.amounts import safe_divide
from loanflow.operators.frames import derive_columns, project_columns, summarize
from loanflow.schemas import ACCOUNT_KEY
from loanflow.sources.workspace import stage

USAGE_FEATURES = ("mean_use", "use_range", "idle_share")
FEATURE_VECTOR = f"array({', '.join(USAGE_FEATURES)})"

Centroid = Sequence[float]


def compute_limit_utilization(
    book: DataFrame, accounts: DataFrame, min_months: int = 6
) -> DataFrame:
    """Compute `USAGE_FEATURES` for each revolving account with at least `min_months` of history."""
    limits = project_columns(
        accounts.filter("credit_limit > 0"), "cust", "credit_limit"
    )
    account_months = derive_columns(
        book.filter("type = 'rvlv' AND bal IS NOT NULL").join(limits, "cust"),
        drawn="least(greatest(bal, 0), credit_limit)",
    )
    usage = summarize(
        account_months,
        ACCOUNT_KEY,
        months="count(*)",
        mean_use=safe_divide("sum(drawn)", "sum(credit_limit)"),
        use_range=safe_divide("max(drawn) - min(drawn)", "max(credit_limit)"),
        idle_share=safe_divide("count_if(drawn = 0)", "count(*)"),
    )
    return usage.filter(f"months >= {min_months}").drop("months")


def with_segments(usage: DataFrame, num_clusters: int = 4, seed: int = 1) -> DataFrame:
    """Add a k-means `segment`, numbered from 0 in ascending order of mean utilization."""
    usage = stage(usage)
    if usage.isEmpty():
        return derive_columns(usage, segment="0")
    assembled = VectorAssembler(
        inputCols=list(USAGE_FEATURES), outputCol="features"
    ).transform(usage)
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3).fit(assembled)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return _assign_clusters(
        usage, _fill_empty_clusters(usage, centroids, num_clusters)
    ).drop("distance")


def _fill_empty_clusters(
    usage: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Reseed each cluster that k-means left empty with the account farthest from its centroid."""
    while True:
        centroids = sorted(centroids)
        clusters = summarize(
            _assign_clusters(usage, centroids),
            ["segment"],
            worst=f"max(struct(distance, {FEATURE_VECTOR} AS point))",
        ).collect()
        centroids = sorted(centroids[row.segment] for row in clusters)
        max_distance, farthest_point = max(row.worst for row in clusters)
        if len(centroids) == num_clusters or max_distance == 0:
            return centroids
        centroids.append(farthest_point)


def _assign_clusters(usage: DataFrame, centroids: list[Centroid]) -> DataFrame:
    squared_distances = (
        " + ".join(
            f"pow({feature} - {value!r}D, 2)"
            for feature, value in zip(USAGE_FEATURES, centroid, strict=True)
        )
        for centroid in centroids
    )
    with_distances = derive_columns(
        usage, distances=f"array({', '.join(squared_distances)})"
    )
    return derive_columns(
        with_distances,
        segment="CAST(array_position(distances, array_min(distances)) - 1 AS int)",
        distance="array_min(distances)",
    ).drop("distances")
