"""Exact order statistics over groups that are too large for one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanflow.operators.frames import (
    derive_columns,
    null_safe_join,
    project_columns,
    summarize,
)
from loanflow.sources.workspace import checkpoint, materialize_lookup, stage

SortOrder = Sequence[str | Column]

# monotonically_increasing_id() stores a row's offset within its partition in these low bits.
ROW_OFFSET_MASK = 2**33 - 1

# Spark pads part-file numbers to five digits, so file names only sort correctly up to this count.
MAX_SORTED_PARTITIONS = 100_000

SKETCH_ACCURACY = 10_000


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: SortOrder, count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with their rank in `place`.

    Spark applies a limit on `row_number` in every map task, so only candidates are shuffled.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(f"place <= {count}")


def sort_into_stable_partitions(df: DataFrame, order_cols: SortOrder) -> DataFrame:
    """Sort by a total order and checkpoint the result so partitions are stable across reads."""
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > MAX_SORTED_PARTITIONS
    ):
        partitioned = df.repartitionByRange(MAX_SORTED_PARTITIONS, *order_cols)
    else:
        partitioned = df.repartitionByRange(*order_cols)
    return checkpoint(partitioned.sortWithinPartitions(*order_cols))


def count_rows_per_partition(sorted_df: DataFrame) -> dict[int, int]:
    """Return the row count of each non-empty partition, keyed by partition id."""
    partition_ids = project_columns(sorted_df, part="spark_partition_id()")
    return dict(summarize(partition_ids, ["part"], size="count(*)").collect())


def with_global_row_number(
    sorted_df: DataFrame, name: str, sizes: dict[int, int] | None = None
) -> DataFrame:
    """Add a 1-based global row number in column `name`.

    The input must come from `sort_into_stable_partitions`, with no shuffle in between. Each
    partition offsets its local row numbers by the row count of the preceding partitions. Only those
    `sizes`, one per partition, are collected to the driver. They are computed if not provided.
    """
    sizes = count_rows_per_partition(sorted_df) if sizes is None else sizes
    starts = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    partition_start = (
        f"array({', '.join(f'{start}L' for start in starts)})[spark_partition_id()]"
    )
    row_offset = f"(monotonically_increasing_id() & {ROW_OFFSET_MASK})"
    return project_columns(
        sorted_df, f"{partition_start} + {row_offset} AS {name}", "*"
    )


def sample_systematic(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_col: str,
    points: int,
) -> DataFrame:
    """Draw a weighted systematic sample using `points` evenly spaced sampling points per group.

    The points are the midpoints of equal intervals of the group's total weight, and a row is
    selected when the cumulative weight reaches one. Weights must be positive decimals and
    `order_cols` must have no ties. Adds `running`, the cumulative weight including the row, and
    `hits`, the number of points the row covers.

    Rows are range-partitioned evenly, so a large group spans many partitions. Per-partition totals
    identify the ranges that contain a sampling point, and only those are sorted.
    """

    def hit_count_expr(running_total: str, amount: str) -> str:
        def points_reached_expr(cumulative_weight: str) -> str:
            return f"(({2 * points} * ({cumulative_weight}) + group_total) DIV (2 * group_total))"

        return f"CAST({points_reached_expr(running_total)} - {points_reached_expr(f'{running_total} - {amount}')} AS int)"

    partitioned = stage(
        derive_columns(
            df.repartitionByRange(*group_cols, *order_cols), part="spark_partition_id()"
        )
    )
    range_key = [*group_cols, "part"]
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    range_totals = derive_columns(
        summarize(partitioned, range_key, range_total=f"sum({weight_col})"),
        group_total=f"sum(range_total) OVER ({partition_clause})",
        range_end=f"sum(range_total) OVER ({partition_clause} ORDER BY part)",
    )
    selected_ranges = project_columns(
        range_totals.filter(f"{hit_count_expr('range_end', 'range_total')} > 0"),
        *range_key,
        "group_total",
        range_start="range_end - range_total",
    )
    candidates = derive_columns(
        null_safe_join(
            partitioned, materialize_lookup(selected_ranges), range_key, "inner"
        ),
        running=f"range_start + sum({weight_col}) OVER ({partition_clause}, part ORDER BY {', '.join(order_cols)})",
    )
    sampled = derive_columns(
        candidates, hits=hit_count_expr("running", weight_col)
    ).filter("hits > 0")
    return sampled.drop("part", "group_total", "range_start")


def compute_lower_medians(
    df: DataFrame, group_cols: Sequence[str], value: str
) -> DataFrame:
    """Return each group's `size` and the exact lower `median` of `value`, which must be non-null.

    A quantile sketch with bounded rank error gives lower and upper bounds for the median. A second
    pass counts the rows outside the bounds and each distinct value within them, about 1/2000 of the
    group. Both passes aggregate on the map side, so `df` should be cheap to read twice.
    """
    approx_value = f"CAST({value} AS double)"
    percentiles = f"array({0.5 - 2 / SKETCH_ACCURACY}, {0.5 + 2 / SKETCH_ACCURACY})"
    bounds_expr = f"approx_percentile({approx_value}, {percentiles}, {SKETCH_ACCURACY})"
    bounds = materialize_lookup(
        summarize(df, group_cols, size="count(*)", bracket=bounds_expr)
    )
    classified = derive_columns(
        null_safe_join(df, bounds, group_cols, "inner"),
        side=f"if({approx_value} < bracket[0], -1, if({approx_value} > bracket[1], 1, 0))",
        inside=f"if({approx_value} BETWEEN bracket[0] AND bracket[1], {value}, NULL)",
    )
    ranked = derive_columns(
        summarize(classified, [*group_cols, "size", "side", "inside"], ties="count(*)"),
        rank=f"sum(ties) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY side, inside)",
    )
    median_rows = ranked.filter("(size + 1) DIV 2 BETWEEN rank - ties + 1 AND rank")
    median_expr = "coalesce(inside, raise_error('the quantile sketch missed a median'))"
    return project_columns(median_rows, *group_cols, "size", median=median_expr)
