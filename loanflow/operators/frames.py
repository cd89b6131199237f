"""Projection, aggregation and join helpers shared by all jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def derive_columns(frame: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns in one projection, resolving every expression against the input."""
    return frame.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def project_columns(frame: DataFrame, /, *kept: str, **exprs: str) -> DataFrame:
    """Select the `kept` columns followed by one column per SQL expression."""
    return frame.selectExpr(
        *kept, *(f"{expr} AS {name}" for name, expr in exprs.items())
    )


def summarize(frame: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by `keys` and compute one column per aggregate."""
    columns = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return frame.groupBy(*keys).agg(*columns)


def aggregate_scalar(frame: DataFrame, aggregate: str) -> Any:
    """Compute one aggregate over all rows."""
    return frame.selectExpr(aggregate).first()[0]


def observe_metrics(
    frame: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach an `Observation` that collects aggregate metrics while the DataFrame is written.

    Write the returned DataFrame in full before reading `get`, which blocks until the write ends.
    """
    observation = Observation()
    columns = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return frame.observe(observation, *columns), observation


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def row_hash(exprs: Iterable[str]) -> str:
    """Return a SQL expression for the 64-bit hash of the given expressions."""
    # xxhash64 skips nulls, so each value is followed by a null indicator.
    return f"xxhash64({', '.join(f'{expr}, {expr} IS NULL' for expr in exprs)})"


def content_checksum(columns: Iterable[str]) -> str:
    """Return an aggregate expression for an order-independent checksum, for change detection."""
    return f"md5(concat_ws(' ', count(*), sum(CAST({row_hash(columns)} AS decimal(28,0)))))"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, also: str = "true"
) -> DataFrame:
    """Join on shared key columns using null-safe equality, keeping one copy of each join key.

    A null unit or currency is a separate group throughout the library. Null-safe keys also give
    each side its own shuffle, even if `right` was just aggregated on them, which adaptive query
    execution needs to split a skewed key of `left` across tasks. `also` is an extra join condition.
    """
    right_aliases = {key: f"{key}_right" for key in keys}
    key_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases),
        F.expr(f"{key_condition} AND ({also})"),
        how,
    )
    if how == "full":
        joined = derive_columns(
            joined,
            **{
                key: f"coalesce({key}, {alias})" for key, alias in right_aliases.items()
            },
        )
    return joined.drop(*right_aliases.values())


def salted_join(
    frame: DataFrame, lookup: DataFrame, key: str, how: str, vary: Sequence[str]
) -> DataFrame:
    """Join ('inner' or 'left') a lookup with unique keys, salting to spread each key across tasks.

    The salt is a hash of the `vary` columns. Lookup rows are replicated only for the salts in use,
    which avoids fan-out on rare keys. `frame` is read twice, so it should be materialized.
    """
    num_salts = frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
    salted = derive_columns(
        frame, salt=f"pmod(xxhash64({', '.join(vary)}), {num_salts})"
    )
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"], how).drop("salt")


def derive_without_pushdown(frame: DataFrame, /, **exprs: str) -> DataFrame:
    """Add columns like `derive_columns`, but sequentially and blocking predicate pushdown on them.

    Spark pushes a filter down by inlining its columns' expressions, which can evaluate an expensive
    one several times. Exploding a one-element array acts as an optimization barrier.
    """
    for name, expr in exprs.items():
        frame = derive_columns(frame, **{name: f"explode(array({expr}))"})
    return frame


def split_generated_code(frame: DataFrame) -> DataFrame:
    """Insert a codegen boundary so that later projections compile into a separate method.

    Spark fuses consecutive projections into one Java method. The JVM does not JIT-compile methods
    above 8,000 bytes, so they run several times slower. A one-element `explode` ends the method
    without changing the rows.
    """
    return derive_without_pushdown(frame, boundary="1").drop("boundary")
