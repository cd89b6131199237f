r"""Convert conversations into token IDs and loss masks for fine-tuning.

Each turn is formatted as `<|im_start|>role\ntext<|im_end|>\n`. The role line and the text are
encoded separately and the two special tokens are inserted as reserved IDs, so content can never
produce or merge with a special token. The formatted text is also unambiguous: content is escaped
by inserting a backslash between `<` and `|`, in addition to any backslashes already there.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import islice
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from loanflow.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from loanflow.llm.batches import Batches
from loanflow.llm.bpe import Vocabulary, map_with_vocabulary
from loanflow.llm.shuffles import materialize
from loanflow.operators.frames import (
    derive_columns,
    null_safe_join,
    project_columns,
    summarize,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"
TEMPLATE_BYTES = len(f"{TURN_START}\n{TURN_END}\n")
TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]
RANGE_KEY_CHARS = 64
PART_BYTES = 1 << 20
BATCH_ROWS = 2048
TURNS_TYPE = "array<struct<role: string, text: string>>"


def escape(text: str) -> str:
    """Escape special-token delimiters in the text. Reversed by `unescape`."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def format_conversations(
    turns_df: DataFrame,
    vocabulary_path: str,
    learn_to_stop: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Encode (`conv_id`, `turn`, `role`, `text`) rows as `token_ids`, `loss_mask` and `formatted`.

    The loss mask covers assistant text and, with `learn_to_stop`, its end-of-turn tokens.
    `vocabulary_path` must point to a lossless vocabulary. Each conversation produces one row unless
    it exceeds `part_bytes`, in which case it is flagged `is_long` and split: `part` n holds the
    turns that start in the nth chunk of `part_bytes` bytes. As a result, no task collects an
    unbounded conversation, regardless of turn numbering, and no turn is truncated or dropped.

    A null role or text is treated as empty, and null turn numbers sort last. Ties are broken by
    role and text, and duplicate rows are kept as repeated turns. Rows with a null `conv_id` form
    one conversation. Other columns are ignored, and empty input produces no rows.
    """
    normalized_df = project_columns(
        turns_df,
        "conv_id",
        unnumbered="turn IS NULL",
        turn="bigint(turn)",
        role="nvl(string(role), '')",
        text="nvl(string(text), '')",
    )
    normalized_df = derive_columns(
        normalized_df,
        size=f"{TEMPLATE_BYTES}L + octet_length(role) + octet_length(text)",
    )
    totals_df = summarize(normalized_df, ["conv_id"], total="sum(size)")
    long_ids_df = materialize(
        totals_df.filter(f"total > {part_bytes}").select("conv_id")
    )
    parts_df = _collect_short_conversations(
        null_safe_join(normalized_df, long_ids_df, ["conv_id"], "anti")
    )
    if not long_ids_df.isEmpty():
        offsets_df = _with_offsets(
            null_safe_join(normalized_df, long_ids_df, ["conv_id"], "semi")
        )
        parts_df = parts_df.unionByName(_split_into_parts(offsets_df, part_bytes))
    task = partial(_encode_turns, learn_to_stop=learn_to_stop)
    schema = "token_ids array<int>, loss_mask array<boolean>, formatted string"
    return map_with_vocabulary(
        parts_df, vocabulary_path, task, schema, turns=col("turns")
    ).drop("turns")


def decode_conversations(formatted_df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode `token_ids` into `turns`, and add `loss_text`, the unescaped text under `loss_mask`."""
    inputs = {"ids": col("token_ids"), "mask": col("loss_mask")}
    return map_with_vocabulary(
        formatted_df,
        vocabulary_path,
        _decode_turns,
        f"turns {TURNS_TYPE}, loss_text string",
        **inputs,
    )


def _collect_short_conversations(turns_df: DataFrame) -> DataFrame:
    """Collect each conversation into a sorted `turns` array. Each must fit in a single part."""
    sorted_expr = f"sort_array(collect_list(struct({', '.join(TURN_SORT_COLUMNS)})))"
    turns_expr = f"transform({sorted_expr}, t -> struct(t.role, t.text))"
    conversations_df = summarize(
        turns_df.repartition("conv_id"), ["conv_id"], turns=turns_expr
    )
    return derive_columns(conversations_df, part="0L", is_long="false")


def _with_offsets(turns_df: DataFrame) -> DataFrame:
    """Deduplicate turns, adding their count (`copies`) and the first copy's byte offset (`at`).

    Turns are range-partitioned, so a large conversation spans many partitions. Offsets are a
    running sum within each partition plus the total size of the preceding partitions.
    """
    distinct_df = summarize(
        turns_df, ["conv_id", *TURN_SORT_COLUMNS, "size"], copies="count(*)"
    )
    # Spark samples range partition keys, so truncate them in a way that preserves the sort order.
    role_key = expr(f"left(role, {RANGE_KEY_CHARS})")
    text_key = expr(
        f"if(length(role) < {RANGE_KEY_CHARS}, left(text, {RANGE_KEY_CHARS}), '')"
    )
    partitioned_df = distinct_df.repartitionByRange(
        "conv_id", "unnumbered", "turn", role_key, text_key
    )
    partitioned_df = materialize(
        derive_columns(
            partitioned_df, span="spark_partition_id()", bytes="size * copies"
        )
    )
    partition_offsets_df = project_columns(
        summarize(partitioned_df, ["conv_id", "span"], bytes="sum(bytes)"),
        "conv_id",
        "span",
        start="sum(bytes) OVER (PARTITION BY conv_id ORDER BY span) - bytes",
    )
    running_sum_expr = f"sum(bytes) OVER (PARTITION BY conv_id, span ORDER BY {', '.join(TURN_SORT_COLUMNS)})"
    joined_df = null_safe_join(
        partitioned_df, materialize(partition_offsets_df), ["conv_id", "span"], "inner"
    )
    return derive_columns(joined_df, at=f"start + {running_sum_expr} - bytes")


def _split_into_parts(offsets_df: DataFrame, part_bytes: int) -> DataFrame:
    """Collect the `turns` that start in each `part`, expanding duplicates only within that part."""

    def count_copies_before(part_expr: str) -> str:
        return f"least(copies, greatest(({part_expr} * {part_bytes} - at + size - 1) DIV size, 0))"

    part_range_expr = (
        f"sequence(at DIV {part_bytes}, (at + bytes - size) DIV {part_bytes})"
    )
    part_copies_df = derive_columns(
        derive_columns(offsets_df, part=f"explode({part_range_expr})"),
        share=f"int({count_copies_before('(part + 1)')} - {count_copies_before('part')})",
    )
    sorted_expr = "sort_array(collect_list(struct(at, share, role, text)))"
    turns_expr = f"flatten(transform({sorted_expr}, t -> array_repeat(struct(t.role, t.text), t.share)))"
    # Deduplicated rows are far smaller than their expansion, so Spark must not coalesce partitions.
    num_partitions = int(
        offsets_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = part_copies_df.filter("share > 0").repartition(
        num_partitions, "conv_id", "part"
    )
    return derive_columns(
        summarize(partitioned_df, ["conv_id", "part"], turns=turns_expr), is_long="true"
    )


def _reserve_special_tokens(vocabulary: Vocabulary) -> tuple[int, int]:
    if not vocabulary.lossless:
        raise ValueError(
            "chat formatting needs a vocabulary that decodes to the original text"
        )
    return vocabulary.reserve(TURN_START), vocabulary.reserve(TURN_END)


def _slice_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(offset, BATCH_ROWS)
            for offset in range(0, len(batch), BATCH_ROWS)
        )


def _encode_turns(vocabulary: Vocabulary, batches: Batches, learn_to_stop: bool):
    start_id, end_id = _reserve_special_tokens(vocabulary)

    def encode_texts(texts) -> pa.ListArray:
        return vocabulary.encode(pa.array(texts, pa.string()), special=False)

    for batch in _slice_batches(batches):
        turns = batch["turns"].flatten()
        roles, texts = turns.field("role").to_pylist(), turns.field("text").to_pylist()
        ones = np.ones(len(turns), np.int32)
        segments = [
            to_list_array(start_id * ones, ones),
            encode_texts(f"{quote(role, safe=' ')}\n" for role in roles),
            encode_texts(map(escape, texts)),
            to_list_array(end_id * ones, ones),
            encode_texts(["\n"] * len(turns)),
        ]
        lengths = np.column_stack(
            [segment.value_lengths().to_numpy() for segment in segments]
        )
        offsets = lengths_to_offsets(lengths.ravel())
        segment_starts = offsets[:-1].reshape(lengths.shape).T
        ids = np.empty(offsets[-1], np.int32)
        for segment, start, length in zip(segments, segment_starts, lengths.T):
            ids[concat_ranges(start, length)] = segment.flatten().to_numpy()

        _, _, text_pos, end_token_pos, newline_pos = segment_starts[
            :, [role == TRAINED_ROLE for role in roles]
        ]
        mask_deltas = np.zeros(len(ids), np.int8)
        mask_deltas[text_pos] += 1
        mask_deltas[newline_pos if learn_to_stop else end_token_pos] -= 1
        mask = np.cumsum(mask_deltas, dtype=np.int8) > 0

        row_lengths = segment_sums(
            lengths.sum(axis=1), batch["turns"].value_lengths().to_numpy()
        )
        yield to_list_array(ids, row_lengths), to_list_array(
            mask, row_lengths
        ), vocabulary.decode(to_list_array(ids, row_lengths))


def _decode_turns(vocabulary: Vocabulary, batches: Batches):
    start_id, end_id = _reserve_special_tokens(vocabulary)
    for batch in _slice_batches(batches):
        ids, row_lengths = (
            batch["ids"].flatten().to_numpy(),
            batch["ids"].value_lengths().to_numpy(),
        )
        bodies = _decode_segments(
            vocabulary, ids, np.flatnonzero(ids == start_id) + 1, ids == end_id
        )
        role_text_pairs = (body.split("\n", 1) for body in bodies)
        turns = [
            {"role": unquote(role), "text": unescape(text)}
            for role, text in role_text_pairs
        ]

        text_mask = batch["mask"].flatten().to_numpy(zero_copy_only=False) & (
            ids != end_id
        )
        mask_deltas = np.diff(text_mask.view(np.int8), prepend=np.int8(0))
        loss_spans = map(
            unescape,
            _decode_segments(
                vocabulary, ids, np.flatnonzero(mask_deltas > 0), mask_deltas < 0
            ),
        )
        loss_texts = [
            "".join(islice(loss_spans, num_spans))
            for num_spans in segment_sums(mask_deltas > 0, row_lengths).tolist()
        ]
        yield to_list_array(
            pa.array(turns), segment_sums(ids == start_id, row_lengths)
        ), loss_texts


def _decode_segments(
    vocabulary: Vocabulary, ids: np.ndarray, starts: np.ndarray, stop_mask: np.ndarray
):
    """Decode the tokens from each start index up to the next position where `stop_mask` is true."""
    lengths = np.flatnonzero(stop_mask) - starts
    return vocabulary.decode(
        to_list_array(ids[concat_ranges(starts, lengths)], lengths)
    )
