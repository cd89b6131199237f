"""Detect benchmark contamination in training documents using one FM-index per shard.

Each task indexes the words of a few megabytes of documents, searches the index for every benchmark
phrase, and merges the matches into spans. Regardless of benchmark size, the documents are read and
indexed once and are never shuffled or persisted.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanflow.llm.arrays import (
    flatten_bytes,
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from loanflow.llm.batches import Batches, with_task_columns, split_batches, encode_utf8
from loanflow.llm.fm_index import NO_SYMBOL, FMIndex
from loanflow.llm.parts import write_partitioned
from loanflow.llm.spans import SPANS_TYPE
from loanflow.llm.words import NON_ALPHANUMERIC, lookup_word_indices, split_words
from loanflow.operators.frames import derive_columns, summarize

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
PART_BYTES = 8 << 20
# Each task buffers indexes for this much text, so one read of a benchmark part serves them all.
MAX_BUFFER_BYTES = 32 << 20
NUM_BUCKETS = 1 << 16
END_OF_TEXT = 1
FIRST_WORD_ID = 2
RESULT_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {SPANS_TYPE}"
PHRASES_SCHEMA = (
    "part int, vocabulary array<binary>, item_ids array<string>, words array<int>, "
    "starts array<long>, lengths array<long>, n_items array<long>, items array<long>"
)


class Phrases(NamedTuple):
    """Distinct word windows of benchmark items, stored as `starts` and `lengths` into `words`.

    Each window has `n_items` consecutive entries in `items`, which are indices into `item_ids`.
    """

    vocabulary: pa.Array
    item_ids: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    n_items: np.ndarray
    items: np.ndarray


# Called inside a task to iterate over the benchmark one part at a time.
PhraseSource = Callable[[], Iterable[Phrases]]


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate each row with the overlap between its `text` and a benchmark (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    `n_hit` counts how many of the `n_words` words fall within a matched window. `spans` holds the
    maximal runs of those words as byte ranges for `loanflow.llm.spans`, and `item_ids` lists the
    distinct matched items, sorted as strings.

    Null texts have no words. An item with a null ID still matches but is not listed. Rows are
    processed independently, so `doc_id` is not required, and other columns are preserved. Texts are
    never truncated. Empty input produces no rows, and an empty benchmark matches nothing.

    The benchmark is broadcast if its measured size fits in one part of about `part_bytes`.
    Otherwise it is written with `loanflow.llm.parts`, and tasks search it one part at a time.
    """
    items_df = benchmark_df.select(
        col("item_id").cast("string"), encode_utf8("text").alias("text")
    ).distinct()
    items_df = derive_columns(
        items_df, bucket=f"pmod(xxhash64(item_id, text), {NUM_BUCKETS})"
    )
    if boundaries := _compute_part_boundaries(items_df, part_bytes):
        task = partial(
            _search,
            source=_store_phrases(items_df, boundaries, window_words),
            held_bytes=MAX_BUFFER_BYTES,
        )
    else:
        task = partial(
            _search, source=_broadcast_phrases(items_df, window_words), held_bytes=0
        )
    return with_task_columns(docs_df, task, RESULT_SCHEMA, text=encode_utf8("text"))


class ShardIndex:
    """An FM-index over one shard of texts, along with the matches found so far.

    Matched word spans are half-open ranges [`first`, `last`), with the text index packed into the
    upper 32 bits.
    """

    def __init__(self, texts: pa.Array):
        self.words = split_words(texts, NON_ALPHANUMERIC)
        self.offsets = flatten_bytes(texts)[1]
        self.text_ends = np.cumsum(self.words.per_text)
        self.index = FMIndex(
            np.insert(self.words.ids + FIRST_WORD_ID, self.text_ends, END_OF_TEXT)
        )
        self.first = self.last = np.empty(0, np.int64)
        self.item_ids = [set() for _ in range(len(texts))]

    def search(self, phrases: Phrases) -> None:
        """Find all occurrences of `phrases` and merge them into the accumulated matches."""
        window_idx, text_idx, starts = self._occurrences(phrases)
        starts = text_idx << 32 | starts
        self.first, self.last = merge_spans(
            np.concatenate([self.first, starts]),
            np.concatenate([self.last, starts + phrases.lengths[window_idx]]),
        )
        text_idx, window_idx = np.divmod(np.unique(text_idx << 32 | window_idx), 2**32)
        counts = phrases.n_items[window_idx]
        item_idx = phrases.items[
            concat_ranges(lengths_to_offsets(phrases.n_items)[window_idx], counts)
        ]
        text_idx, item_idx = np.divmod(
            np.unique(np.repeat(text_idx, counts) << 32 | item_idx), 2**32
        )
        for row, item_id in zip(
            text_idx.tolist(), phrases.item_ids.take(item_idx).to_pylist()
        ):
            self.item_ids[row].add(item_id)

    def result(self) -> tuple:
        """Return the `RESULT_SCHEMA` columns, with one row per text."""
        text_idx = self.first >> 32
        starts = self.first % 2**32
        ends = self.last % 2**32
        byte_ranges = (
            np.stack([self.words.starts[starts], self.words.ends[ends - 1]])
            - self.offsets[text_idx]
        )
        spans = pa.StructArray.from_arrays(list(byte_ranges), ["start", "end"])
        spans_per_text = np.bincount(text_idx, minlength=len(self.item_ids))
        sorted_item_ids = [sorted(item_ids - {None}) for item_ids in self.item_ids]
        return (
            self.words.per_text,
            segment_sums(ends - starts, spans_per_text),
            sorted_item_ids,
            to_list_array(spans, spans_per_text),
        )

    def _occurrences(
        self, phrases: Phrases
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window index, text index and starting word index of each match.

        Windows containing a word outside the shard's vocabulary cannot be encoded and are skipped.
        """
        word_ids = lookup_word_indices(self.words.vocabulary, phrases.vocabulary)[
            phrases.words
        ]
        cumulative_missing = lengths_to_offsets(word_ids < 0)
        starts, lengths = phrases.starts, phrases.lengths
        candidates = np.flatnonzero(
            cumulative_missing[starts] == cumulative_missing[starts + lengths]
        )
        patterns = _extract_padded_windows(
            word_ids + FIRST_WORD_ID, starts[candidates], lengths[candidates]
        )
        pattern_idx, positions = self.index.find(patterns)
        text_idx = np.searchsorted(
            self.text_ends + np.arange(len(self.text_ends)), positions
        )
        return candidates[pattern_idx], text_idx, positions - text_idx


def _search(batches: Batches, source: PhraseSource, held_bytes: int):
    for group in _group_batches(split_batches(batches, SHARD_BYTES), held_bytes):
        shards = [ShardIndex(batch["text"]) for batch in group]
        for phrases in source():
            for shard in shards:
                shard.search(phrases)
        while shards:
            yield shards.pop(0).result()


def _group_batches(batches: Batches, size: int) -> Iterator[list[pa.RecordBatch]]:
    """Yield consecutive batches in groups of at least `size` bytes. The last may be smaller."""
    group, group_bytes = [], 0
    for batch in batches:
        group.append(batch)
        group_bytes += batch.nbytes
        if group_bytes >= size:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def _compute_part_boundaries(items_df: DataFrame, max_bytes: int) -> list[int]:
    """Return the buckets that start a new part. Only single-bucket parts can exceed `max_bytes`."""
    bucket_sizes_df = summarize(
        items_df, ["bucket"], size="sum(length(text) + nvl(octet_length(item_id), 0))"
    )
    boundaries, current_bytes = [], 0
    for bucket, size in sorted(bucket_sizes_df.collect()):
        if current_bytes and current_bytes + size > max_bytes:
            boundaries.append(bucket)
            current_bytes = 0
        current_bytes += size
    return boundaries


def _broadcast_phrases(items_df: DataFrame, size: int) -> PhraseSource:
    broadcast = items_df.sparkSession.sparkContext.broadcast(
        tuple(_build_phrases(items_df.toArrow(), size))
    )
    return lambda: [Phrases(*broadcast.value)]


def _store_phrases(
    items_df: DataFrame, boundaries: list[int], size: int
) -> PhraseSource:
    """Build each part's phrases on the executors and write them as one row of array columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(PHRASES_SCHEMA))

    def serialize_part(part: pa.Table) -> pa.Table:
        columns = [
            to_list_array(values, np.array([len(values)]))
            for values in _build_phrases(part, size)
        ]
        return pa.table([part["part"][:1], *columns], arrow_schema.names).cast(
            arrow_schema
        )

    def deserialize_part(row: pa.Table) -> Phrases:
        vocabulary, item_ids, *numeric_arrays = (
            column.combine_chunks().flatten() for column in row.columns
        )
        return Phrases(
            vocabulary, item_ids, *(values.to_numpy() for values in numeric_arrays)
        )

    lower_boundaries_expr = (
        f"filter(array({', '.join(map(str, boundaries))}), cut -> cut <= bucket)"
    )
    partitioned_df = derive_columns(
        items_df, part=f"size({lower_boundaries_expr})"
    ).repartition(len(boundaries) + 1, "part")
    serialized_df = partitioned_df.groupBy("part").applyInArrow(
        serialize_part, PHRASES_SCHEMA
    )
    parts = write_partitioned(serialized_df, "part", len(boundaries) + 1)
    return lambda: (deserialize_part(parts.read(part_id)) for part_id in parts.numbers)


def _build_phrases(items: pa.Table, size: int) -> Phrases:
    words = split_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
    window_lengths = np.minimum(words.per_text, size)
    windows_per_item = (words.per_text - window_lengths + 1) * (window_lengths > 0)
    item_idx = segment_ids(windows_per_item)
    starts = concat_ranges(lengths_to_offsets(words.per_text)[:-1], windows_per_item)
    windows = _extract_padded_windows(words.ids, starts, window_lengths[item_idx])
    _, unique_idx, inverse = np.unique(
        windows, axis=0, return_index=True, return_inverse=True
    )
    window_idx, window_items = np.divmod(
        np.unique(inverse.ravel() << 32 | item_idx), 2**32
    )
    return Phrases(
        vocabulary=words.vocabulary,
        item_ids=items["item_id"].combine_chunks(),
        words=words.ids,
        starts=starts[unique_idx],
        lengths=window_lengths[item_idx[unique_idx]],
        n_items=np.bincount(window_idx),
        items=window_items,
    )


def _extract_padded_windows(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return slices of `symbols` as rows of a 2D array, padded to the longest with `NO_SYMBOL`."""
    width = lengths.max(initial=1)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(symbols, (0, width)), width
    )[starts]
    windows[np.arange(width) >= lengths[:, None]] = NO_SYMBOL
    return windows
