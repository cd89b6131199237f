"""Remove byte spans from texts."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanflow.llm.batches import Batches, with_task_columns, split_batches, encode_utf8

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
BLOCK_BYTES = 4 << 20


def remove_byte_spans(docs: DataFrame) -> DataFrame:
    """Add a `kept` column with the exact UTF-8 bytes of `text` outside `spans`.

    The spans must be sorted, half-open byte ranges.
    """

    def remove_spans(batches: Batches):
        for segments_by_text in _pieces(batches):
            yield [[b"".join(segments) for segments in segments_by_text]]

    return with_task_columns(
        docs, remove_spans, "kept binary", text=encode_utf8("text"), spans=col("spans")
    )


def remove_text_spans(docs: DataFrame) -> DataFrame:
    """Add a `kept` string column with `spans` removed from `text`.

    Multibyte characters split by a span boundary are dropped.
    """

    def remove_spans(batches: Batches):
        for segments_by_text in _pieces(batches):
            yield [
                [
                    "".join(segment.decode(errors="ignore") for segment in segments)
                    for segments in segments_by_text
                ]
            ]

    return with_task_columns(
        docs, remove_spans, "kept string", text=encode_utf8("text"), spans=col("spans")
    )


def _pieces(batches: Batches) -> Iterator[Iterator[list[bytes]]]:
    for batch in split_batches(batches, BLOCK_BYTES):
        yield map(
            _slice_outside_spans, batch["text"].to_pylist(), batch["spans"].to_pylist()
        )


def _slice_outside_spans(text: bytes, spans: list[dict] | None) -> list[bytes]:
    boundaries = [
        0,
        *(span[key] for span in spans or () for key in ("start", "end")),
        len(text),
    ]
    return [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
