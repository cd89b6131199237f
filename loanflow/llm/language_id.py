"""Language identification using rank-order n-gram profiles.

A profile lists a text's most frequent n-grams in rank order. The distance between a text and a
language is the out-of-place measure: the sum of n-gram rank differences between their profiles
(Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

N-grams are one to four UTF-8 bytes of a lowercased word padded with a space on each side. Each is
packed losslessly into 32 bits, left-aligned, so frequency ties are broken by byte order.
"""

import unicodedata
from collections.abc import Iterable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanflow.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from loanflow.llm.batches import (
    Batches,
    with_task_columns,
    split_batches,
    map_batches,
    encode_utf8,
)
from loanflow.llm.shuffles import materialize
from loanflow.operators.frames import derive_columns, aggregate_scalar, summarize

UNDETERMINED = "und"
TEXT_GRAMS = 300
LANGUAGE_GRAMS = 1000
MAX_PROFILE_ROWS = 4_000_000
MIN_SCORE = 0.1
BLOCK_BYTES = 2 << 20
CHUNK_BYTES = 1 << 20
SPACE = 0x20


class LanguageProfiles(NamedTuple):
    """The profiles of all languages, as (`gram`, `language`, `rank`) entries sorted by n-gram."""

    languages: list[str]
    size: int
    gram: np.ndarray
    language: np.ndarray
    rank: np.ndarray


def learn_profiles(docs_df: DataFrame, size: int = LANGUAGE_GRAMS) -> LanguageProfiles:
    """Build a profile of the `size` most frequent n-grams per `lang`, using each `text` in full.

    Rows with a null language or no letters are ignored, and duplicate rows are all counted.
    """
    labelled_df = docs_df.select(
        col("lang").cast("string"), encode_utf8("text").alias("text")
    ).dropna()
    counts_df = map_batches(
        labelled_df, _count_by_language, "lang string, gram long, count long"
    )
    counts_df = summarize(counts_df, ["lang", "gram"], count="sum(count)")
    # Rank in progressively fewer salt buckets, so no task ranks all n-grams of a large language.
    for num_buckets in (64, 8, 1):
        partition_keys = f"lang, pmod(xxhash64(gram), {num_buckets})"
        rank = f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY count DESC, gram)"
        counts_df = derive_columns(counts_df, rank=rank).filter(f"rank <= {size}")
    profiles_df = materialize(counts_df)
    if aggregate_scalar(profiles_df, "count(*)") > MAX_PROFILE_ROWS:
        raise ValueError(
            f"languages times profile size must not exceed {MAX_PROFILE_ROWS}"
        )
    table = profiles_df.toArrow().sort_by("gram")
    languages, language_idx = np.unique(table["lang"].to_numpy(), return_inverse=True)
    ngrams = table["gram"].to_numpy().astype(np.uint32)
    rank = table["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), size, ngrams, language_idx, rank)


def identify_language(
    docs_df: DataFrame, profiles: LanguageProfiles, text_grams: int = TEXT_GRAMS
) -> DataFrame:
    """Add `lang_pred`, the closest language to each full `text`, and its `score` from 0 to 1.

    The score is 1 if the text's `text_grams` most frequent n-grams all have the same rank in the
    language profile, and 0 if none appear in it. Ties are broken by language name. Null texts and
    texts without letters get `und` with score 0, as do all texts if `profiles` has no languages.
    Rows are processed independently, and other columns are preserved.
    """
    broadcast = docs_df.sparkSession.sparkContext.broadcast(tuple(profiles))
    task = partial(
        _identify_batches, shared=broadcast, text_grams=min(text_grams, profiles.size)
    )
    return with_task_columns(
        docs_df, task, "lang_pred string, score double", text=encode_utf8("text")
    )


def filter_identified(
    docs_df: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Run `identify_language` and keep rows that match a language with at least `min_score`.

    If `profiles` has no languages to match, keep every row whose text contains a letter.
    """
    is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    has_letters = col("text").rlike(r"\p{L}")
    return identify_language(docs_df, profiles).filter(
        is_identified if profiles.languages else has_letters
    )


def _count_by_language(batches: Batches):
    for batch in split_batches(batches, BLOCK_BYTES):
        texts, langs = (
            _normalize_texts(batch["text"]),
            batch["lang"].dictionary_encode(),
        )
        for language_idx, lang in enumerate(langs.dictionary.to_pylist()):
            rows = np.flatnonzero(langs.indices.to_numpy() == language_idx)
            ngrams, counts = _count_ngrams(np.concatenate([texts[row] for row in rows]))
            yield pa.repeat(lang, len(ngrams)), ngrams, counts


def _identify_batches(batches: Batches, shared: Broadcast, text_grams: int):
    profiles = LanguageProfiles(*shared.value)
    for batch in split_batches(batches, BLOCK_BYTES):
        yield zip(
            *(
                _find_nearest_language(text, profiles, text_grams)
                for text in _normalize_texts(batch["text"])
            )
        )


def _find_nearest_language(
    text: np.ndarray, profiles: LanguageProfiles, text_grams: int
) -> tuple[str, float]:
    ngrams, counts = _count_ngrams(text)
    if not len(ngrams) or not profiles.languages:
        return UNDETERMINED, 0.0
    top_ngrams = np.sort(-counts << 32 | ngrams)[:text_grams].astype(np.uint32)
    match_starts = np.searchsorted(profiles.gram, top_ngrams)
    match_counts = np.searchsorted(profiles.gram, top_ngrams, "right") - match_starts
    entry_idx = concat_ranges(match_starts, match_counts)
    rank_distances = np.abs(
        profiles.rank[entry_idx] - np.repeat(np.arange(len(top_ngrams)), match_counts)
    )
    scores = np.bincount(
        profiles.language[entry_idx], profiles.size - rank_distances, minlength=1
    )
    return profiles.languages[scores.argmax()], scores.max() / (
        profiles.size * len(top_ngrams)
    )


def _normalize_texts(texts: pa.Array) -> list[np.ndarray]:
    """Return lowercased UTF-8 texts with everything but letters and marks replaced by spaces.

    Each text is padded with a space on both sides. Texts without letters become empty.
    """
    padded = [f" {text.decode(errors='replace')} " for text in texts.to_pylist()]
    starts = lengths_to_offsets(np.fromiter(map(len, padded), np.int64))[:-1]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    normalized, is_letter, byte_lengths = _build_character_tables(
        np.flatnonzero(np.bincount(code_points)).tolist()
    )
    data = np.frombuffer(
        normalized.take(code_points).tobytes().decode("utf-32-le").encode(), np.uint8
    )
    offsets = lengths_to_offsets(
        np.add.reduceat(byte_lengths.take(code_points), starts, dtype=np.int64)
    )
    has_letters = np.logical_or.reduceat(is_letter.take(code_points), starts)
    return [
        data[start:end] if keep else data[:0]
        for (start, end), keep in zip(pairwise(offsets), has_letters)
    ]


def _build_character_tables(
    code_points: Iterable[int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build code point lookup tables: normalized value, letter flag and normalized UTF-8 length."""
    normalized, is_letter, byte_lengths = (
        np.zeros(max(code_points) + 1, dtype) for dtype in ("<u4", bool, np.uint8)
    )
    for code_point in code_points:
        category = unicodedata.category(chr(code_point))[0]
        char = chr(code_point).lower()[0] if category in "LM" else " "
        normalized[code_point], is_letter[code_point], byte_lengths[code_point] = (
            ord(char),
            category == "L",
            len(char.encode()),
        )
    return normalized, is_letter, byte_lengths


def _count_ngrams(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams of a normalized text and their counts."""
    ngrams, counts = _count_chunk_ngrams(text[: CHUNK_BYTES + 3])
    for offset in range(CHUNK_BYTES, len(text), CHUNK_BYTES):
        chunk_ngrams, chunk_counts = _count_chunk_ngrams(
            text[offset : offset + CHUNK_BYTES + 3]
        )
        ngrams, inverse = np.unique(
            np.concatenate([ngrams, chunk_ngrams]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, chunk_counts])).astype(
            np.int64
        )
    return ngrams, counts


def _count_chunk_ngrams(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count n-grams that start in the first `CHUNK_BYTES` and lie within one space-padded word."""
    size = min(len(text), CHUNK_BYTES)
    padded = np.frombuffer(text.tobytes() + b"    ", np.uint8)
    four_grams = np.ndarray(size, ">u4", padded, strides=(1,)).astype(np.uint32)
    in_word = padded != SPACE
    first_in_word = in_word[:size]
    second_in_word = in_word[1 : size + 1]
    third_in_word = in_word[2 : size + 2]
    ngrams = np.concatenate(
        [
            four_grams.compress(first_in_word) & 0xFF000000,
            four_grams.compress(first_in_word | second_in_word) & 0xFFFF0000,
            four_grams.compress(second_in_word) & 0xFFFFFF00,
            four_grams.compress(second_in_word & third_in_word),
        ]
    )
    ngrams.sort()
    run_offsets = np.append(np.flatnonzero(run_start_mask(ngrams)), len(ngrams))
    return ngrams[run_offsets[:-1]], run_offsets[1:] - run_offsets[:-1]
