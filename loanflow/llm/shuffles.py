"""Helpers for mitigating shuffle skew and cleaning up shuffle files early."""

from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanflow.session import temporary_conf_defaults
from loanflow.sources.workspace import stage


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark deletes shuffle files as soon as each query ends."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return temporary_conf_defaults(spark, {conf_key: "true"})


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a staging table in the shared directory and free its shuffle files.

    Spark then knows the table's size, and broadcasts it in joins only if it is small.
    """
    with shuffle_cleanup(df.sparkSession):
        return stage(df)


def split_crowded(
    rows: DataFrame,
    keys: Sequence[str],
    limit: int,
    splits: Iterable[Callable[[DataFrame], DataFrame]],
) -> DataFrame:
    """Split hot keys, those with more than `limit` rows, into finer-grained keys.

    Applies each function in `splits` to the remaining hot-key rows, stopping once none are left.
    """
    balanced_parts = []
    for split in splits:
        hot_keys = materialize(
            rows.groupBy(*keys).count().filter(col("count") > limit).select(*keys)
        )
        if hot_keys.isEmpty():
            break
        balanced_parts.append(rows.join(hot_keys, list(keys), "anti"))
        rows = materialize(split(rows.join(hot_keys, list(keys), "semi")))
    return reduce(DataFrame.unionByName, balanced_parts, rows)
