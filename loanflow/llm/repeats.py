"""Exact substring deduplication with longest-previous-factor arrays.

A window is a substring of `min_length` bytes. A single suffix array would be many times the size
of the corpus, so it is built in shards, and only over suffixes that can have a match:

1. Key every window by its anchor. If a key occurs only once, its windows are unique.
2. Extract the runs of windows with repeated keys as excerpts and shuffle them by key.
3. Sort the excerpts' suffixes within each shard. The previous and next smaller position in that
   order give each suffix its longest earlier match, which is removed if it is long enough.

Hashes only select which suffixes are compared. Every removal is verified by a byte comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, struct, xxhash64

from loanflow.llm.anchors import count_anchor_candidates, iter_anchor_runs
from loanflow.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    merge_spans,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from loanflow.llm.batches import (
    Batches,
    coalesce_batches,
    map_batches,
    temp_column_name,
    encode_utf8,
)
from loanflow.llm.shuffles import materialize, split_crowded
from loanflow.llm.spans import SPANS_TYPE
from loanflow.llm.suffixes import longest_previous_factors, sort_short_suffixes
from loanflow.operators.frames import derive_columns, project_columns, summarize

MIN_LENGTH = 100
HOT_KEY_THRESHOLD = 1024
# Windows per band in each successive split of hot-key excerpts, down to single windows.
BAND_WIDTHS = (16, 4, 1)
RUNS_PER_BATCH = 500_000
EXCERPTS_PER_BATCH = 100_000
SHARD_EXCERPTS = 256
PAD_BYTE = 0xFF

# `version` is a hash of the text that distinguishes different texts with the same id.
DOCUMENT_KEY = ["doc_id", "version"]
POSITION_KEY = [*DOCUMENT_KEY, "start"]
EXCERPT_SCHEMA = (
    "doc_id long, version long, start int, windows int, lead int, bytes binary"
)


def find_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Add `spans`: the sorted, half-open, maximal byte ranges of `text` that repeat earlier text.

    A byte is in a span if it is covered by a substring of `min_length` UTF-8 bytes that also starts
    in a document with a smaller integer `doc_id`, or earlier in the same one. Matches may overlap,
    but never cross documents. Use `loanflow.llm.spans` to remove the spans. Hot keys with more than
    `crowd` excerpts are split to reduce skew, which does not affect the result.

    All rows and other columns are preserved. Null and short texts have no spans. Rows with a null
    id are excluded from matching and have no spans. Rows with the same id and text count as one
    document and get the same spans; different texts with the same id are ordered by their hash.
    Texts are never truncated, and empty input produces empty output.
    """
    n_anchor_candidates = count_anchor_candidates(min_length)
    doc_key_cols = [
        col("doc_id").cast("long"),
        xxhash64(encode_utf8("text")).alias("version"),
    ]
    texts = docs.filter("doc_id IS NOT NULL").select(
        *doc_key_cols, encode_utf8("text").alias("text")
    )

    candidates = texts.join(
        materialize(_find_candidate_runs(texts, min_length)), "doc_id"
    )
    excerpts = map_batches(
        candidates,
        partial(_extract_deduplicated_excerpts, window=min_length),
        EXCERPT_SCHEMA,
    )
    excerpts = materialize(_with_band_key(excerpts, min_length, n_anchor_candidates))
    splits = [
        partial(_split_bands, window=min_length, width=w)
        for w in BAND_WIDTHS
        if w < n_anchor_candidates
    ]
    rekeyed = split_crowded(
        excerpts.filter("key IS NOT NULL"),
        ["key"],
        crowd,
        [*splits, _deduplicate_windows],
    )
    shards = (
        rekeyed.filter("key IS NOT NULL")
        .select("key", *POSITION_KEY, "bytes")
        .repartition("key")
    )
    matches = map_batches(
        shards.sortWithinPartitions("key", *POSITION_KEY),
        partial(_find_earlier_matches, window=min_length),
        "doc_id long, version long, start long, end long",
    )
    duplicates = excerpts.unionByName(rekeyed).filter("key IS NULL")
    duplicates = project_columns(
        duplicates, *POSITION_KEY, end=f"start + windows + {min_length - 1}L"
    )

    match_col = temp_column_name()
    doc_spans = materialize(
        _merge_document_spans(matches.unionByName(duplicates))
    ).select(struct("*").alias(match_col))
    join_condition = [
        key_col == col(match_col)[name]
        for key_col, name in zip(doc_key_cols, DOCUMENT_KEY)
    ]
    spans = coalesce(col(match_col)["spans"], array().cast(SPANS_TYPE))
    return (
        docs.join(doc_spans, join_condition, "left")
        .withColumn("spans", spans)
        .drop(match_col)
    )


def _find_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's `runs` of windows whose key occurs more than once in the corpus.

    Runs whose key repeats within a task are already candidates. Only the first (the `witness`)
    goes to the key's partition to match runs from other tasks. The rest are salted so that a
    common passage does not skew that partition.
    """
    runs = map_batches(
        texts.drop("version"),
        partial(_list_runs, window=window),
        "key long, doc_id long, run long, witness boolean",
    )
    salt = "if(NOT witness, xxhash64(doc_id, run), 0)"
    counted = derive_columns(runs, meetings=f"count(*) OVER (PARTITION BY key, {salt})")
    candidates = counted.filter("witness IS NOT NULL OR meetings > 1")
    return summarize(
        candidates.repartition("doc_id"), ["doc_id"], runs="collect_set(run)"
    )


def _list_runs(batches: Batches, window: int):
    """Yield each run's key, document id, bit-packed (start, windows, lead) and `witness` flag.

    `witness` is true for a key's first run in a batch, false for the rest, and null if the key
    occurs only once in the batch.
    """

    def iter_run_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for runs in iter_anchor_runs(*flatten_bytes(batch["text"]), window):
                packed = runs.start << 16 | runs.windows << 8 | runs.lead
                yield pa.record_batch(
                    {"key": runs.key, "doc": doc_ids[runs.text], "run": packed}
                )

    for runs in coalesce_batches(iter_run_batches(), RUNS_PER_BATCH):
        runs = runs.take(np.argsort(runs["key"].to_numpy()))
        is_first = run_start_mask(runs["key"].to_numpy())
        yield *runs.columns, pa.array(is_first, mask=is_first & np.roll(is_first, -1))


def _extract_deduplicated_excerpts(batches: Batches, window: int):
    """Yield each run's excerpt, nulling `bytes` on all but the earliest copy in each batch.

    A duplicate's suffixes would sort directly after the original's, so it can skip the shuffle.
    """
    for excerpts in coalesce_batches(
        _iter_excerpts(batches, window), EXCERPTS_PER_BATCH
    ):
        excerpts = excerpts.sort_by([(name, "ascending") for name in POSITION_KEY])
        content_ids = excerpts["bytes"].dictionary_encode().indices.to_numpy()
        position_rank = np.cumsum(
            run_start_mask(*(excerpts[name].to_numpy() for name in POSITION_KEY))
        )
        earliest_rank = position_rank[np.unique(content_ids, return_index=True)[1]]
        is_earliest = pa.array(position_rank == earliest_rank[content_ids])
        yield *excerpts.columns[:-1], pc.if_else(is_earliest, excerpts["bytes"], None)


def _iter_excerpts(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    max_length = window + count_anchor_candidates(window)
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        lookahead = sliding_window_view(np.pad(data, (0, max_length)), max_length)
        all_rows = segment_ids(batch["runs"].value_lengths().to_numpy())
        all_runs = batch["runs"].flatten().to_numpy()
        for chunk_start in range(0, len(all_runs), EXCERPTS_PER_BATCH):
            row, run = (
                values[chunk_start : chunk_start + EXCERPTS_PER_BATCH]
                for values in (all_rows, all_runs)
            )
            in_bounds = (
                offsets[row] + (run >> 16) + (run >> 8 & 255) + window - 1
                <= offsets[row + 1]
            )
            row, run = row[in_bounds], run[in_bounds]
            start = run >> 16
            n_windows = run >> 8 & 255
            anchor_offset = run & 255
            lengths = n_windows + window - 1
            padded = lookahead[offsets[row] + start]
            content = padded[np.arange(max_length) < lengths[:, None]]
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row) for name in DOCUMENT_KEY},
                    "start": start,
                    "windows": n_windows,
                    "lead": anchor_offset,
                    "bytes": to_binary_array(content, lengths_to_offsets(lengths)),
                }
            )


def _with_band_key(excerpts: DataFrame, window: int, width: int) -> DataFrame:
    """Add `key`: a hash of the bytes shared by all windows in the excerpt's band.

    Windows are grouped into bands of `width` by distance from their anchor. Each excerpt lies in
    a single band.
    """
    shared_bytes = f"substring(bytes, lead % {width} + 1, {window - width + 1})"
    return derive_columns(
        excerpts, key=f"if(bytes IS NULL, NULL, xxhash64({shared_bytes}))"
    )


def _split_bands(excerpts: DataFrame, window: int, width: int) -> DataFrame:
    """Split excerpts into narrower bands, whose windows share more bytes and so have finer keys."""
    bands = f"explode(sequence((lead - windows + 1) DIV {width}, lead DIV {width}))"
    exploded = derive_columns(
        derive_columns(excerpts, band=bands),
        skip=f"int(greatest(lead - (band + 1) * {width} + 1, 0))",
        stop=f"int(least(lead - band * {width} + 1, windows))",
    )
    narrowed = project_columns(
        exploded,
        *DOCUMENT_KEY,
        start="start + skip",
        windows="stop - skip",
        lead="lead - skip",
        bytes=f"substring(bytes, skip + 1, stop - skip + {window - 1})",
    )
    return _with_band_key(narrowed, window, width)


def _deduplicate_windows(windows: DataFrame) -> DataFrame:
    """Null `key` and `bytes` on duplicate single windows so that only the earliest reaches a shard.

    The earliest is found by aggregation and joined back by position, so no task collects all copies.
    """
    fields = ", ".join([*POSITION_KEY, "windows", "lead", "key"])
    earliest = project_columns(
        summarize(windows, ["bytes"], row=f"min(struct({fields}))"), "row.*", "bytes"
    )
    duplicates = windows.join(earliest, POSITION_KEY, "anti").drop("key", "bytes")
    return earliest.unionByName(duplicates, allowMissingColumns=True)


def _find_earlier_matches(batches: Batches, window: int):
    """Yield the duplicate spans of each shard. Excerpts must be sorted by key and position.

    If a key continues into the next shard, its excerpts containing a first occurrence carry over.
    """
    carryover = []
    for batch in batches:
        while len(batch):
            size = SHARD_EXCERPTS + 2 * sum(map(len, carryover))
            shard = pa.concat_batches([*carryover, batch[:size]])
            batch = batch[size:]
            spans, has_first_occurrence = _match_shard(shard, window)
            keys = shard["key"].to_numpy()
            carryover = [shard.filter(has_first_occurrence & (keys == keys[-1]))]
            yield spans


def _match_shard(shard: pa.RecordBatch, window: int) -> tuple[list, np.ndarray]:
    """Return a shard's matched spans as columns, and a mask of excerpts with an unmatched window."""
    data, offsets = flatten_bytes(shard["bytes"])
    lengths = np.diff(offsets)
    suffix_width = lengths.max() + 1
    padded = np.full((len(shard), 2 * suffix_width - window), PAD_BYTE, np.uint8)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = data

    n_windows = lengths - window + 1
    row = segment_ids(n_windows)
    suffix_offset = concat_ranges(0, n_windows)
    suffixes = sliding_window_view(padded, suffix_width, axis=1)[row, suffix_offset]
    order, lcp = sort_short_suffixes(suffixes, lengths[row] - suffix_offset)

    doc_id, version, start = (shard[name].to_numpy() for name in POSITION_KEY)
    doc_order = np.lexsort([version, doc_id])
    doc_rank = np.empty(len(shard), np.int64)
    doc_rank[doc_order] = np.cumsum(
        run_start_mask(doc_id[doc_order], version[doc_order])
    )
    position = (doc_rank << 32 | start)[row] + suffix_offset
    match_lengths = np.empty(len(order), np.int64)
    match_lengths[order] = longest_previous_factors(position[order], lcp, window)

    matched = match_lengths > 0
    match_starts = (row * suffix_width + suffix_offset)[matched]
    span_starts, span_ends = merge_spans(
        match_starts, match_starts + match_lengths[matched]
    )
    span_rows = span_starts // suffix_width
    shift = start[span_rows] - span_rows * suffix_width
    return [
        doc_id[span_rows],
        version[span_rows],
        span_starts + shift,
        span_ends + shift,
    ], segment_sums(~matched, n_windows) > 0


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted list per document."""
    window_prefix = "PARTITION BY doc_id, version ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING"
    flagged = derive_columns(
        spans, opens=f"start > max(end) OVER ({window_prefix} AND 1 PRECEDING)"
    )
    numbered = derive_columns(
        flagged, run=f"count_if(opens) OVER ({window_prefix} AND CURRENT ROW)"
    )
    merged = summarize(
        numbered, [*DOCUMENT_KEY, "run"], start="min(start)", end="max(end)"
    )
    return summarize(
        merged, DOCUMENT_KEY, spans="sort_array(collect_list(struct(start, end)))"
    )
