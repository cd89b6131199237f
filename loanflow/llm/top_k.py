"""Exact top-k search by inner product, with distributed histogram selection.

Each tile scores one query block against one candidate block, and its score matrix is never
shuffled. Each pass sums the per-tile score histograms of a query to determine the next eight bits
of its kth highest score. A final pass emits only the scores that meet this threshold. Vectors are
shuffled once into stored blocks that the tiles read. The state between passes is a DataFrame with
two numbers per query, so no vectors or scores are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loanflow.llm.parts import PartitionedTable, write_partitioned
from loanflow.llm.shuffles import materialize
from loanflow.operators.frames import (
    derive_columns,
    aggregate_scalar,
    project_columns,
    summarize,
)

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
QUERIES_PER_BATCH = 32
DIGIT_BITS = 8
SCORE_BITS = 64


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantize `embedding` as floor(scale * x), returning `vec_id` and an integer `vector`.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the smallest vector. Other columns are ignored. A scaled component
    that overflows 64 bits raises an error.
    """
    scaled = f"{scale} * double(x)"
    overflow_error = "raise_error('a component does not fit 64 bits')"
    quantized = f"if({scaled} >= -{2**63}D AND {scaled} < {2**63}D, floor({scaled}), {overflow_error})"
    is_finite = "forall(embedding, x -> nvl(abs(double(x)) < double('inf'), false))"
    vectors = project_columns(
        embeddings.filter(f"vec_id IS NOT NULL AND {is_finite}"),
        vec_id="bigint(vec_id)",
        vector=f"transform(embedding, x -> {quantized})",
    )
    return materialize(summarize(vectors, ["vec_id"], vector="min(vector)"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block_size: int = QUERY_BLOCK,
    candidate_block_size: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must be in the format returned by `quantize`. Self-matches are excluded by id, and
    ties go to the smaller id. Shorter vectors are treated as zero-padded. Scores are exact, and one
    that overflows a signed 64-bit integer raises an error. If either input is empty, so is the
    result.
    """
    num_query_blocks, max_query_norm = _get_block_count_and_max_norm(
        queries, query_block_size
    )
    num_candidate_blocks, max_candidate_norm = _get_block_count_and_max_norm(
        candidates, candidate_block_size
    )
    score_bound = math.ceil(max_query_norm * max_candidate_norm * 1.001)
    bits = min(score_bound.bit_length() + 1, SCORE_BITS)
    num_partitions = min(2 * num_query_blocks * num_candidate_blocks, 1_000_000)
    tables = [
        write_partitioned(
            project_columns(df, "vec_id", "vector"), _block(num_blocks), num_blocks
        )
        for df, num_blocks in (
            (queries, num_query_blocks),
            (candidates, num_candidate_blocks),
        )
    ]

    def map_tiles(state: DataFrame, reducer: Callable, columns: list[str]) -> DataFrame:
        candidate_block_expr = f"explode(sequence(0, {num_candidate_blocks - 1}))"
        replicated = derive_columns(
            state, down=_block(num_query_blocks), across=candidate_block_expr
        )
        tiles = replicated.repartition(num_partitions, "down", "across").groupBy(
            "down", "across"
        )
        schema = ", ".join(f"{name} long" for name in columns)
        return tiles.applyInArrow(
            lambda rows: _process_tile(rows, *tables, score_bound, reducer, columns),
            schema,
        )

    # Invariant: the kth score is the `need`th highest score in the range [low, low + 2^bits).
    state = project_columns(queries, "vec_id", low=f"{-(1 << bits - 1)}L", need=f"{k}L")
    while bits:
        shift = max(bits - DIGIT_BITS, 0)
        histogram_fn = partial(_compute_histograms, shift=shift, bins=1 << bits - shift)
        state = materialize(
            _refine_thresholds(
                state, map_tiles(state, histogram_fn, ["vec_id", "bin", "count"]), shift
            )
        )
        bits = shift

    top_scores = map_tiles(state, _select_top_scores, ["query_id", "vec_id", "score"])
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return project_columns(top_scores, "query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _block(num_blocks: int) -> str:
    return f"int(pmod(xxhash64(vec_id), {num_blocks}))"


def _get_block_count_and_max_norm(
    vectors: DataFrame, block_size: int
) -> tuple[int, float]:
    norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    row_count, max_norm = aggregate_scalar(
        vectors, f"struct(count(*), greatest(max({norm_expr}), 1D))"
    )
    return max(math.ceil(row_count / block_size), 1), max_norm


def _refine_thresholds(
    state: DataFrame, histograms: DataFrame, shift: int
) -> DataFrame:
    """Narrow each query's score range to the bin that contains its kth highest score.

    A query with fewer than k scores uses its lowest non-empty bin.
    """
    totals = summarize(histograms, ["vec_id", "bin"], count="sum(count)")
    cumulative = derive_columns(
        totals, above="sum(count) OVER (PARTITION BY vec_id ORDER BY bin DESC) - count"
    )
    # The collected list is bounded: one entry per bin, and at most 2^DIGIT_BITS bins.
    bins = summarize(cumulative, ["vec_id"], bins="collect_list(struct(bin, above))")
    with_kth_bin = derive_columns(
        state.join(bins, "vec_id"), kth="array_min(filter(bins, b -> b.above < need))"
    )
    low = f"bigint(low + kth.bin * {1 << shift}BD)"
    return project_columns(with_kth_bin, "vec_id", low=low, need="need - kth.above")


def _process_tile(
    state: pa.Table,
    asked: PartitionedTable,
    offered: PartitionedTable,
    score_bound: int,
    reducer: Callable,
    columns: list[str],
) -> pa.Table:
    results = [np.empty((len(columns), 0), np.int64)]
    query_block_id = state["down"][0].as_py()
    candidate_block_id = state["across"][0].as_py()
    if candidate_block_id in offered.numbers:
        query_block = asked.read(query_block_id)
        candidates = offered.read(candidate_block_id)
        indices = pc.index_in(
            state["vec_id"], value_set=query_block["vec_id"].combine_chunks()
        )
        queries = state.append_column("vector", query_block["vector"].take(indices))
        results += [
            np.stack(reducer(*batch))
            for batch in _iter_score_batches(queries, candidates, score_bound)
        ]
    return pa.table(list(np.concatenate(results, axis=1)), columns)


def _iter_score_batches(
    queries: pa.Table, candidates: pa.Table, score_bound: int
) -> Iterator[tuple]:
    """Yield scores per query batch, with the query ids, query state and sorted candidate ids.

    The `others` mask is false for self-matches. Inner products use the fastest dtype that
    represents every partial sum exactly.
    """
    dtype_limits = (
        (2**24, np.float32),
        (2**53, np.float64),
        (2**63, np.int64),
        (math.inf, object),
    )
    dtype = next(dtype for limit, dtype in dtype_limits if score_bound < limit)
    candidates = candidates.sort_by("vec_id")
    query_matrix = _to_matrix(queries, dtype)
    candidate_matrix = _to_matrix(candidates, dtype)
    dim = min(query_matrix.shape[1], candidate_matrix.shape[1])
    candidate_ids = candidates["vec_id"].to_numpy()
    state = np.stack([queries[name].to_numpy() for name in ("vec_id", "low", "need")])
    for start in range(0, len(query_matrix), QUERIES_PER_BATCH):
        rows = slice(start, start + QUERIES_PER_BATCH)
        query_ids, low, need = state[:, rows, None]
        products = query_matrix[rows, :dim] @ candidate_matrix[:, :dim].T
        others = query_ids != candidate_ids
        products[~others] = 0
        if dtype is object and not -(2**63) <= products.min() <= products.max() < 2**63:
            raise OverflowError(
                "an inner product does not fit 64 bits; use a smaller scale"
            )
        yield products.astype(
            np.int64
        ), others, query_ids.ravel(), low, need, candidate_ids


def _to_matrix(table: pa.Table, dtype: type) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix.astype(dtype)


def _compute_histograms(
    scores, others, asked, low, need, _offered, shift: int, bins: int
) -> tuple:
    """Return each query's highest non-empty bins, enough to cover `need` scores in this tile."""
    # Viewed as unsigned, the offset of a score below `low` wraps around past the last bin.
    bin_indices = np.minimum((scores - low).view(np.uint64) >> shift, bins).view(
        np.int64
    )
    bin_indices[~others] = bins
    bin_indices += np.arange(len(low))[:, None] * (bins + 1)
    counts = np.bincount(bin_indices.ravel(), minlength=len(low) * (bins + 1))
    counts = counts.reshape(len(low), -1)[:, :-1]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_indices, selected_bins = np.nonzero((counts > 0) & (counts_above < need))
    return asked[query_indices], selected_bins, counts[query_indices, selected_bins]


def _select_top_scores(scores, others, asked, low, need, offered) -> tuple:
    """Select scores above the kth highest, plus up to `need` ties in ascending id order."""
    tied = (scores == low) & others
    query_indices, candidate_indices = np.nonzero(
        (scores > low) & others | tied & (tied.cumsum(axis=1) <= need)
    )
    return (
        asked[query_indices],
        offered[candidate_indices],
        scores[query_indices, candidate_indices],
    )
