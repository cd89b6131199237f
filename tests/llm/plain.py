"""Naive reference implementations of the operators, shared by the operator and query tests."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import xxhash
from tokenizers import Tokenizer

from loanflow.llm import bpe


@cache
def vocabularies(name):
    tokenizer_json = Path(bpe.vocabulary_path(name)).read_text(encoding="utf-8")
    return bpe.Vocabulary(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_tokenize(name, text):
    tokenizer = vocabularies(name)[1]
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def reference_split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_overlap(text, items, size=10):
    words = reference_split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        length = min(size, len(item := reference_split_words(item)))
        ngrams = {
            tuple(item[i : i + length]) for i in range(len(item) - length + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


def reference_spans(rows, length):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - length + 1):
            if data[start : start + length] not in seen:
                seen.add(data[start : start + length])
            elif spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], start + length)
            else:
                spans.append((start, start + length))
        result[doc_id] = spans
    return result


def reference_simhash(text, size=3):
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + size] for i in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_duplicate_groups(fingerprints, distance):
    group_by_id = {}
    for root in sorted(fingerprints):
        queue = [] if root in group_by_id else [root]
        group_by_id.setdefault(root, root)
        for member in queue:
            for candidate in fingerprints.keys() - group_by_id.keys():
                if (
                    fingerprints[member] ^ fingerprints[candidate]
                ).bit_count() <= distance:
                    group_by_id[candidate] = root
                    queue.append(candidate)
    return group_by_id


def reference_collocations(rows, top=2000, min_count=30, max_words=4):
    """Rank collocations in (lang, text) rows by counting every phrase and checking its subphrases."""
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^ \t]+", segment))
            counts_by_lang["und" if lang is None else lang].update(
                _ngrams(words, 1, max_words)
            )
    for lang, counts in counts_by_lang.items():
        phrases = {
            words
            for words, count in counts.items()
            if len(words) > 1 and count >= min_count
        }
        subsumed = {
            subphrase
            for longer in phrases
            for subphrase in _ngrams(longer, 2, len(longer) - 1)
            if 100 * counts[longer] >= 80 * counts[subphrase]
        }
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = []
        for words in phrases - subsumed:
            split_counts = [
                (counts[words[:i]], counts[words[i:]]) for i in range(1, len(words))
            ]
            scores = [2_000_000 * counts[words] // sum(pair) for pair in split_counts]
            weakest_split = split_counts[scores.index(min(scores))]
            candidates.append(
                (-min(scores), -counts[words], b" ".join(words), weakest_split)
            )
        for rank, (neg_score, neg_count, phrase, weakest_split) in enumerate(
            sorted(candidates)[:top], 1
        ):
            yield lang, rank, phrase.decode(), -neg_count, *weakest_split, total_words, -neg_score


def reference_resample(
    docs, target_texts, features, percent=10, min_words=20, seed=2024
):
    """Apply importance resampling to (doc_id, text) rows, given the target texts.

    Return a Counter of (doc_id, n_features, weight, score, rank) tuples.
    """
    min_n, max_n, num_buckets = features

    def split_words(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        ngrams = _ngrams(split_words(text), min_n, max_n)
        return [zlib.crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]

    source_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    source_total = source_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    rows, candidates = [], []
    for doc_id, text in docs:
        buckets = hash_ngrams(text)
        weight = sum(map(log_ratios.get, buckets))
        doc_hash = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(
            -1000 * math.log(-math.log((doc_hash + 0.5) / 2**32))
        )
        rows.append(
            [doc_id, len(buckets), weight, None if doc_id is None else score, None]
        )
        if doc_id is not None and len(split_words(text)) >= min_words:
            candidates.append(rows[-1])
    candidates.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


def _ngrams(words, min_n, max_n):
    sizes = range(min_n, max_n + 1)
    return (
        words[start : start + size]
        for size in sizes
        for start in range(len(words) - size + 1)
    )
