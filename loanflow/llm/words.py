"""Tokenize texts into words, lowercasing ASCII letters and leaving all other bytes unchanged."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loanflow.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets

WHITESPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)
# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words from a batch of texts, in order of occurrence.

    `starts` and `ends` are byte offsets into the concatenated texts.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    per_text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> TokenizedWords:
    """Split on separator bytes and dictionary-encode the words, without per-word Python objects."""
    data, offsets = flatten_bytes(texts)
    lowercased = data.tobytes().lower()
    is_word_byte = bytes(code not in separators for code in range(256))
    in_word = np.frombuffer(lowercased.translate(is_word_byte), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = np.frombuffer(lowercased.translate(None, separators), np.uint8)
    words = to_binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    words_per_text = np.diff(np.searchsorted(starts, offsets))
    return TokenizedWords(
        words.dictionary, words.indices.to_numpy(), words_per_text, starts, ends
    )


def lookup_word_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's index in `vocabulary`, or -1. Neither array may contain duplicates.

    Building a hash table costs more than probing it, so the shorter array is the build side.
    """
    if len(vocabulary) <= len(words):
        return (
            pc.index_in(words, value_set=vocabulary.cast(words.type))
            .fill_null(-1)
            .to_numpy()
        )
    indices = np.full(len(words) + 1, -1, np.int32)
    indices[lookup_word_indices(words, vocabulary)] = np.arange(len(vocabulary))
    return indices[:-1]


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield a text's lowercased, whitespace-delimited words in bounded chunks."""
    return (chunk[0].lower().split() for chunk in CHUNK_PATTERN.finditer(text))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each byte string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(False)), np.uint64, len(words)
    )


def combine_hashes(prefix_hashes: np.ndarray, last_hashes: np.ndarray) -> np.ndarray:
    """Hash each sequence by combining the hashes of its prefix and its last element."""
    mixed = prefix_hashes * HASH_MULTIPLIER + last_hashes
    return (mixed ^ mixed >> 32) * HASH_MULTIPLIER
