"""Byte-pair encoding and decoding of a corpus, with a vocabulary in the `tokenizers` JSON format.

No shuffle is needed. Each task splits its texts at spaces, encodes the uncached pieces, and
concatenates their token ids per text. Merging and decoding are implemented here. Normalization
and pre-tokenization are delegated to the `tokenizers` package, whose Unicode tables define them.
"""

import json
import os
import re
from array import array
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from loanflow.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    segment_sums,
)
from loanflow.llm.batches import (
    Batches,
    Outputs,
    with_task_columns,
    split_batches,
    encode_utf8,
)
from loanflow.llm.merges import MergeTable, merge_words
from loanflow.llm.words import lookup_word_indices

BLOCK_BYTES = 4 << 20
CACHE_BYTES = 32 << 20
# Bytes that map to their own code point in a byte-level vocabulary; the rest map to U+0100 onwards.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead bytes of all whitespace and control characters.
WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


class Vocabulary:
    """A byte-level BPE vocabulary in which a space before non-whitespace is a word boundary."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        token_to_id = spec["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        merge_rules = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self.merges = MergeTable(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in merge_rules
            ]
        )

        non_printable = sorted(set(range(256)) - set(PRINTABLE))
        byte_decoder = dict(
            zip(
                [*PRINTABLE, *range(256, 256 + len(non_printable))],
                PRINTABLE + non_printable,
            )
        )
        self.symbol_ids = np.zeros((2, max(byte_decoder) + 1), np.int32)
        for row, suffix in zip(
            self.symbol_ids, ("", model.get("end_of_word_suffix") or "")
        ):
            row[list(byte_decoder)] = [
                token_to_id[chr(code_point) + suffix] for code_point in byte_decoder
            ]

        # Without a decoder, the format specifies joining the raw tokens with spaces.
        self.joiner = b"" if spec["decoder"] else b" "
        char_map, codec = (
            (byte_decoder, "latin-1") if spec["decoder"] else ({}, "utf-8")
        )
        id_to_bytes = {
            token_id: token.translate(char_map).encode(codec)
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special.items()
        }
        self.spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

        minimal_spec = spec | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        tokenizer = tokenizers.Tokenizer.from_str(json.dumps(minimal_spec))
        self.normalize = (
            tokenizer.normalizer.normalize_str if spec["normalizer"] else str
        )
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.lossless = bool(spec["decoder"]) and not spec["normalizer"]
        self._seen: dict[bool, tuple[pa.Array, pa.ListArray]] = {}

    def reserve(self, token: str) -> int:
        """Reserve a new id that decodes to `token` and is never produced by encoding."""
        self.spellings = pa.concat_arrays([self.spellings, pa.array([token.encode()])])
        return len(self.spellings) - 1

    def encode(self, texts: pa.Array, special: bool = True) -> pa.ListArray:
        """Encode texts to token ids. If `special` is false, treat special tokens as plain text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.append(data == 0x20, True)
        space_indices = np.flatnonzero(is_boundary[:-2])
        is_boundary[
            space_indices[
                np.isin(data[space_indices + 1], WHITESPACE_LEAD_BYTES, kind="table")
            ]
        ] = False
        is_boundary[offsets - 1], is_boundary[offsets] = False, True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        ids_by_piece = self._look_up(pieces.dictionary, special)
        return _concatenate(
            ids_by_piece, pieces.indices, np.searchsorted(piece_offsets, offsets)
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each id list to text, skipping null or unknown ids and replacing invalid UTF-8."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self.spellings))
        tokens = to_list_array(
            self.spellings.take(flat_ids[in_vocab]), segment_sums(in_vocab, lengths)
        )
        joined = pc.binary_join(tokens, pa.scalar(self.joiner))
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _look_up(self, pieces: pa.Array, special: bool) -> pa.ListArray:
        """Return token ids for distinct pieces, using a cache that is cleared when full."""
        cached_pieces, ids = self._seen.pop(
            special, (pieces[:0], pa.array([], pa.list_(pa.int32())))
        )
        indices = lookup_word_indices(cached_pieces, pieces).copy()
        cache_misses = pieces.filter(indices < 0)
        indices[indices < 0] = len(cached_pieces) + np.arange(len(cache_misses))
        cached_pieces = pa.concat_arrays([cached_pieces, cache_misses])
        ids = pa.concat_arrays([ids, self._encode_pieces(cache_misses, special)])
        if cached_pieces.nbytes + ids.nbytes <= CACHE_BYTES:
            self._seen[special] = cached_pieces, ids
        return ids.take(indices)

    def _encode_pieces(self, pieces: pa.Array, special: bool) -> pa.ListArray:
        """Encode pieces. Special tokens use negative indices to avoid collisions with words."""
        word_to_index = {}
        word_indices = array("q")
        offsets = array("q", [0])
        special_to_index = {
            token: i - len(self.special) for i, token in enumerate(self.special)
        }
        for piece in pieces.to_pylist():
            text = piece.decode(errors="replace")
            for part in self.special_pattern.split(text) if special else [text]:
                if special and part in special_to_index:
                    word_indices.append(special_to_index[part])
                    continue
                for word, _ in self.split(self.normalize(part)):
                    word_indices.append(
                        word_to_index.setdefault(word, len(word_to_index))
                    )
            offsets.append(len(word_indices))
        special_ids = pa.array(
            [[token_id] for token_id in self.special.values()], pa.list_(pa.int32())
        )
        ids_by_word = pa.concat_arrays(
            [special_ids, self._encode_words(list(word_to_index))]
        )
        return _concatenate(
            ids_by_word,
            np.asarray(word_indices) + len(special_to_index),
            np.asarray(offsets),
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        lengths = np.fromiter(map(len, words), np.int64)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self.symbol_ids[0, code_points]
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = self.symbol_ids[1, code_points[last_indices]]
        return to_list_array(*merge_words(self.merges, symbols, lengths))


def vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def encode(docs: DataFrame, path: str) -> DataFrame:
    """Encode `text` into `token_ids`, without adding special tokens, truncating or padding.

    Null text is treated as empty and produces no ids. Rows are encoded independently, and other
    columns are preserved. Empty input produces empty output.
    """

    def encode_batches(vocabulary: Vocabulary, batches: Batches):
        return (
            [vocabulary.encode(batch["text"])]
            for batch in split_batches(batches, BLOCK_BYTES)
        )

    return map_with_vocabulary(
        docs, path, encode_batches, "token_ids array<int>", text=encode_utf8("text")
    )


def decode(docs: DataFrame, path: str) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. A null list decodes to an empty string."""

    def decode_batches(vocabulary: Vocabulary, batches: Batches):
        return ([vocabulary.decode(batch["ids"])] for batch in batches)

    return map_with_vocabulary(
        docs, path, decode_batches, "decoded string", ids=col("token_ids")
    )


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode in one pass, storing the ids in `packed_ids` as little-endian uint32."""

    def round_trip_batches(vocabulary: Vocabulary, batches: Batches):
        for batch in split_batches(batches, BLOCK_BYTES):
            ids = vocabulary.encode(batch["text"])
            packed_ids = ids.values.to_numpy().astype("<u4").view(np.uint8)
            offsets = 4 * ids.offsets.to_numpy().astype(np.int64)
            yield to_binary_array(packed_ids, offsets), vocabulary.decode(ids)

    return map_with_vocabulary(
        docs,
        path,
        round_trip_batches,
        "packed_ids binary, decoded string",
        text=encode_utf8("text"),
    )


def map_with_vocabulary(
    df: DataFrame,
    path: str,
    task: Callable[[Vocabulary, Batches], Outputs],
    schema: str,
    **inputs: Column,
) -> DataFrame:
    """Apply `with_task_columns` with a broadcast vocabulary. Only the driver reads `path`."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    _validate_tokenizer_spec(json.loads(tokenizer_json))
    broadcast_json = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def process_partition(batches: Batches):
        batches = iter(batches)
        first_batch = next(batches, None)
        return (
            ()
            if first_batch is None
            else task(Vocabulary(broadcast_json.value), chain([first_batch], batches))
        )

    return with_task_columns(df, process_partition, schema, **inputs)


def _concatenate(parts: pa.ListArray, indices, offsets: np.ndarray) -> pa.ListArray:
    """Gather `parts` at `indices` and concatenate them into one list per range in `offsets`."""
    selected = parts.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        (model["type"], last_step.get("type")) != ("BPE", "ByteLevel")
        or last_step["add_prefix_space"]
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or (spec["decoder"] or last_step)["type"] != "ByteLevel"
        or any(
            " " in t["content"] or any(map(t.get, token_options))
            for t in spec["added_tokens"]
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
