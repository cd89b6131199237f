"""Importance resampling of documents towards a target distribution, using Arrow kernels.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The
first pass counts hashed word n-grams in the corpus and the target to get each bucket's log
frequency ratio. The second pass sums the log ratios per document. Adding Gumbel noise and taking
the top scores then samples without replacement, in proportion to the importance weights.

Weighting and ranking never shuffle the text, and only one number per bucket is broadcast.
"""

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loanflow.llm.arrays import segment_ids, segment_sums
from loanflow.llm.batches import (
    Batches,
    with_task_columns,
    split_batches,
    map_batches,
    encode_utf8,
)
from loanflow.llm.shuffles import materialize
from loanflow.llm.words import NON_ALPHANUMERIC, TokenizedWords, split_words
from loanflow.operators.frames import derive_columns, project_columns, summarize
from loanflow.operators.ordering import (
    sort_into_stable_partitions,
    with_global_row_number,
)

BLOCK_BYTES = 4 << 20
# Logarithms are stored as integer thousandths so that sums are independent of summation order.
SCALE = 1000


class HashedNgramFeatures(NamedTuple):
    """Settings for n-grams of `shortest` to `longest` words, space-joined and bucketed by CRC-32."""

    shortest: int = 1
    longest: int = 2
    buckets: int = 10_000


class ImportanceModel(NamedTuple):
    """The scaled log ratio of target to corpus frequency for each bucket of `features`."""

    features: HashedNgramFeatures
    by_bucket: np.ndarray


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    **sample_kwargs,
) -> DataFrame:
    """Sample `docs` by `doc_id` towards the text distribution of `target`, keeping all columns.

    `sample_kwargs` is passed to `sample_by_weight`. Rows with a null id are never returned, and
    all rows that share a sampled id are returned.
    """
    ranked = sample_by_weight(
        with_importance_weights(docs, fit_importance_model(docs, target, features)),
        **sample_kwargs,
    )
    return docs.join(
        ranked.filter("rank IS NOT NULL").select("doc_id"), "doc_id", "semi"
    )


def fit_importance_model(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> ImportanceModel:
    """Fit per-bucket log ratios on the `text` of all rows of both inputs, with add-one smoothing.

    Duplicate rows count each time. An empty input is treated as uniform over the buckets.
    """
    if not 1 <= features.shortest <= features.longest or features.buckets < 1:
        raise ValueError(f"{features} describes no features")
    corpus_counts, target_counts = (
        _count_buckets(df, features) + 1 for df in (docs, target)
    )
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return ImportanceModel(
        features, np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios])
    )


def with_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add `n_words`, `n_features` and `weight`, the sum of the log ratios of all n-grams in `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    Null and empty texts get 0 in all three columns. Rows are scored independently, without
    truncation or deduplication. Existing columns with these names are replaced and all others are
    preserved. Empty input produces empty output.
    """
    features = model.features
    broadcast_log_ratios = docs.sparkSession.sparkContext.broadcast(model.by_bucket)

    def score_batches(batches: Batches):
        for block in split_batches(batches, BLOCK_BYTES):
            words = split_words(block["text"], NON_ALPHANUMERIC)
            n_features, weight = np.zeros((2, len(block)), np.int64)
            for buckets, ngram_ids, ngrams_per_text in _hash_ngrams(words, features):
                n_features += ngrams_per_text
                weight += segment_sums(
                    pc.take(broadcast_log_ratios.value[buckets], ngram_ids).to_numpy(),
                    ngrams_per_text,
                )
            yield words.per_text, n_features, weight

    return with_task_columns(
        docs,
        score_batches,
        "n_words long, n_features long, weight long",
        text=encode_utf8("text"),
    )


def sample_by_weight(
    weighted_docs: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 0
) -> DataFrame:
    """Rank the output of `with_importance_weights` for Gumbel top-k sampling.

    Returns `doc_id`, `n_words`, `n_features`, `weight`, a noisy `score` and `rank` for every row.
    Among rows with at least `min_words` words, the top `percent` by score (count rounded down) are
    ranked from 1, with ties broken by the smaller id. All other rows have a null rank.

    The noise depends only on the seed and the id, so rows with a null id have no score and are
    ineligible. Duplicate rows get consecutive ranks. No task or driver holds the full ranking.
    """
    uniform_expr = f"(bigint(conv(left(sha2('{seed}:' || doc_id, 256), 8), 16, 10)) + 0.5D) / {2**32}"
    base_cols = ("doc_id", "n_words", "n_features", "weight")
    score_expr = f"weight + floor(-{SCALE} * ln(-ln({uniform_expr})))"
    scored = materialize(project_columns(weighted_docs, *base_cols, score=score_expr))
    is_eligible = f"(n_words >= {min_words} AND doc_id IS NOT NULL)"
    candidates = derive_columns(scored.filter(is_eligible), falling="-score")
    sample_size = percent * candidates.count() // 100
    numbered = with_global_row_number(
        sort_into_stable_partitions(candidates, ["falling", "doc_id", "weight"]),
        "place",
    )
    ranked = project_columns(
        numbered, *base_cols, "score", rank=f"if(place <= {sample_size}, place, NULL)"
    )
    return ranked.unionByName(
        scored.filter(f"NOT {is_eligible}"), allowMissingColumns=True
    )


def _count_buckets(docs: DataFrame, features: HashedNgramFeatures) -> np.ndarray:
    def count_partition(batches: Batches):
        counts = np.zeros(features.buckets, np.int64)
        for block in split_batches(batches, BLOCK_BYTES):
            words = split_words(block["text"], NON_ALPHANUMERIC)
            for buckets, ngram_ids, _ in _hash_ngrams(words, features):
                np.add.at(
                    counts, buckets, np.bincount(ngram_ids, minlength=len(buckets))
                )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        docs.select(encode_utf8("text").alias("text")),
        count_partition,
        "bucket long, n long",
    )
    totals = summarize(partial_counts, ["bucket"], n="sum(n)").toArrow()
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _hash_ngrams(
    words: TokenizedWords, features: HashedNgramFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n, yield the distinct n-grams' buckets, the n-gram ids in order, and counts per text.

    An n-gram is encoded as a pair of ids: its (n-1)-gram prefix and its last word. Only distinct
    pairs are converted to strings and hashed.
    """
    word_ids = words.ids.astype(np.int64)
    n_words = words.per_text
    text_ends = np.cumsum(n_words)[segment_ids(n_words)]
    ngram_vocabulary = words.vocabulary
    ngram_ids = word_ids
    starts = np.arange(len(word_ids))
    for offset in range(features.longest):
        if offset:
            in_bounds = starts + offset < text_ends[starts]
            starts = starts[in_bounds]
            pairs = pc.dictionary_encode(
                ngram_ids[in_bounds] << 32 | word_ids[starts + offset]
            )
            prefix_ids, last_word_ids = np.divmod(pairs.dictionary.to_numpy(), 2**32)
            separator = pa.scalar(b" ", ngram_vocabulary.type)
            ngram_vocabulary = pc.binary_join_element_wise(
                ngram_vocabulary.take(prefix_ids),
                words.vocabulary.take(last_word_ids),
                separator,
            )
            ngram_ids = pairs.indices.to_numpy().astype(np.int64)
        if offset + 1 >= features.shortest:
            checksums = np.fromiter(
                map(zlib.crc32, ngram_vocabulary.to_numpy(False)), np.int64
            )
            yield checksums % features.buckets, ngram_ids, np.maximum(
                n_words - offset, 0
            )
