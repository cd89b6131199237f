"""Compute exact per-language counts of candidate phrases in a corpus.

Candidates are broadcast to tasks as bounded-size Bloom filters, keyed by a hash of the language
and words. A filter admits more false positives as it fills up. The counts are still exact, because
it accepts either all occurrences of a phrase or none, and phrases are grouped by their bytes
rather than by hash.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from loanflow.llm.arrays import flatten_bytes, lengths_to_offsets, segment_ids
from loanflow.llm.batches import Batches, Task, split_batches, map_batches
from loanflow.llm.words import combine_hashes, hash_words, split_words
from loanflow.operators.frames import project_columns, summarize

# Phrases never span these delimiters.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
BLOCK_BYTES = 1 << 20
BITS_PER_PHRASE = 64
MAX_SIEVE_BITS = 1 << 27


class Tokens(NamedTuple):
    """A block's token ids and hashes, in order.

    `room` is the number of tokens left in each token's segment, including the token itself.
    """

    languages: pa.Array
    vocabulary: pa.Array
    language: np.ndarray
    ids: np.ndarray
    hashes: np.ndarray
    room: np.ndarray
    per_text: np.ndarray


def count_words(texts: DataFrame) -> DataFrame:
    """Count words from the binary `lang` and `text` columns, as `lang`, `phrase` and count `a`."""

    def count_partition(batches: Batches):
        for tokens in _tokenize(batches):
            yield _count_phrases(tokens, np.arange(len(tokens.ids)), 1)

    return _aggregate_counts(texts, count_partition)


def count_pairs(texts: DataFrame, words: Broadcast) -> DataFrame:
    """Count bigrams with both words in the Bloom filter `words`. May include false positives."""

    def count_partition(batches: Batches):
        for tokens in _tokenize(batches):
            in_filter = _might_contain(words.value, tokens.hashes)
            yield _count_phrases(
                tokens,
                np.flatnonzero(in_filter[:-1] & in_filter[1:] & (tokens.room[:-1] > 1)),
                2,
            )

    return _aggregate_counts(texts, count_partition)


def count_extensions(
    texts: DataFrame, seed_filter: Broadcast, bigram_filter: Broadcast, longest: int
) -> DataFrame:
    """Count phrases of 3 to `longest` words that extend a seed phrase by one word at either end.

    May include false positives. Phrases containing a bigram not in `bigram_filter` may be omitted.
    """

    def count_partition(batches: Batches):
        for tokens in _tokenize(batches):
            hashes = combine_hashes(tokens.hashes[:-1], tokens.hashes[1:])
            is_candidate = _might_contain(bigram_filter.value, hashes) & (
                tokens.room[:-1] > 1
            )
            for size in range(3, longest + 1):
                is_candidate = is_candidate[:-1] & is_candidate[1:]
                starts = np.flatnonzero(is_candidate)
                extends_seed = _might_contain(
                    seed_filter.value, np.stack([hashes[starts], hashes[starts + 1]])
                )
                yield _count_phrases(tokens, starts[extends_seed.any(axis=0)], size)
                hashes = combine_hashes(hashes[:-1], tokens.hashes[size - 1 :])

    return _aggregate_counts(texts, count_partition)


def build_bloom_filter(phrases: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of all (`lang`, `phrase`) pairs, capped at `MAX_SIEVE_BITS` bits."""
    n_bits = min(BITS_PER_PHRASE << phrases.count().bit_length(), MAX_SIEVE_BITS)

    def hash_partition(batches: Batches):
        for tokens in _tokenize(batches):
            starts = lengths_to_offsets(tokens.per_text)[:-1]
            hashes = tokens.hashes[starts]
            for offset in range(1, tokens.per_text.max()):
                has_token = tokens.per_text > offset
                hashes[has_token] = combine_hashes(
                    hashes[has_token], tokens.hashes[starts[has_token] + offset]
                )
            cell, bitmask = _bloom_positions(hashes, n_bits // 64)
            yield cell, bitmask.view(np.int64)

    binary_phrases = project_columns(
        phrases, lang="binary(lang)", text="binary(phrase)"
    )
    positions = map_batches(binary_phrases, hash_partition, "cell long, bit long")
    cell_masks = summarize(positions, ["cell"], bits="bit_or(bit)").toArrow()
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    bloom_filter[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(bloom_filter.view(np.uint64))


def _bloom_positions(hashes: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> 32 & n_cells - 1).view(np.int64), 1 << (hashes >> 58)


def _might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cell, bitmask = _bloom_positions(hashes, len(bloom_filter))
    return bloom_filter[cell] & bitmask != 0


def _tokenize(batches: Batches) -> Iterator[Tokens]:
    is_delimiter = np.isin(np.arange(256), list(SEGMENT_DELIMITERS))
    for block in split_batches(batches, BLOCK_BYTES):
        words = split_words(block["text"], BLANKS + SEGMENT_DELIMITERS)
        data, offsets = flatten_bytes(block["text"])
        boundaries = np.sort(
            np.concatenate([offsets, np.flatnonzero(is_delimiter[data])])
        )
        segment_starts = np.searchsorted(words.starts, boundaries)
        n_remaining = np.repeat(
            segment_starts[1:], np.diff(segment_starts)
        ) - np.arange(len(words.ids))
        languages = block["lang"].dictionary_encode()
        lang_ids = languages.indices.to_numpy()[segment_ids(words.per_text)]
        hashes = combine_hashes(
            hash_words(languages.dictionary)[lang_ids],
            hash_words(words.vocabulary)[words.ids],
        )
        lang_names = languages.dictionary
        yield Tokens(
            lang_names,
            words.vocabulary,
            lang_ids,
            words.ids,
            hashes,
            n_remaining,
            words.per_text,
        )


def _count_phrases(tokens: Tokens, starts: np.ndarray, size: int) -> tuple:
    """Return the language, bytes and count of each distinct `size`-word phrase at `starts`."""
    phrase_ids = tokens.language[starts]
    for offset in range(size):
        keys = (
            phrase_ids.astype(np.int64) * len(tokens.vocabulary)
            + tokens.ids[starts + offset]
        )
        phrase_ids = pc.dictionary_encode(keys).indices.to_numpy()
    counts = np.bincount(phrase_ids)
    phrase_starts = np.empty(len(counts), np.int64)
    phrase_starts[phrase_ids] = starts
    words = (
        tokens.vocabulary.take(tokens.ids[phrase_starts + offset])
        for offset in range(size)
    )
    phrases = pc.binary_join_element_wise(
        *words, pa.scalar(b" ", tokens.vocabulary.type)
    )
    return tokens.languages.take(tokens.language[phrase_starts]), phrases, counts


def _aggregate_counts(texts: DataFrame, task: Task) -> DataFrame:
    """Sum partial counts by language and phrase. Pre-aggregating per block avoids hot keys."""
    partial_counts = map_batches(texts, task, "lang binary, phrase binary, a long")
    counts = summarize(partial_counts, ["lang", "phrase"], a="sum(a)")
    return project_columns(counts, lang="string(lang)", phrase="string(phrase)", a="a")
