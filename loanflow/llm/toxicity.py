"""Toxicity scoring with FTRL-proximal logistic regression on hashed word n-grams and skip-grams.

Labelled texts are hash-partitioned into shards of bounded size. In each pass, every shard trains
online from the broadcast state, and Spark averages the resulting states by coordinate (McDonald
et al., "Distributed Training Strategies for the Structured Perceptron", 2010). Shard assignment and
ordering depend only on the texts, so the model is independent of the input partitioning.

The hash space is large to avoid collisions between harmless and abusive words. The model remains
small because L1 regularization makes it sparse, and only its nonzero weights are broadcast.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loanflow.llm.arrays import segment_ids, run_start_mask
from loanflow.llm.batches import (
    Batches,
    with_task_columns,
    split_batches,
    map_batches,
    encode_utf8,
)
from loanflow.llm.ftrl import Hyperparameters, update_state, logistic
from loanflow.llm.shuffles import materialize
from loanflow.llm.words import NON_ALPHANUMERIC, combine_hashes, hash_words, split_words
from loanflow.operators.frames import derive_columns, aggregate_scalar, summarize

HASH_BITS = 40
INTERCEPT = 0
# Word pairs at distance 1 are bigrams; pairs at distances 2 and 3 are skip-grams.
DISTANCES = (1, 2, 3)
# Longer words also emit prefixes of these byte lengths, so inflected forms share a feature.
STEM_BYTES = (5, 7)
BLOCK_BYTES = 1 << 20
SHARD_BYTES = 16 << 20
MAX_COORDINATES = 1 << 20
# Between passes, prune coordinates whose |z| is below this fraction of the L1 threshold.
RETAINED_FRACTION = 1 / 6
PREFILTER_SLOTS = 1 << 20


class Model(NamedTuple):
    """Sparse model with sorted hashed `coordinates` and their nonzero `weights`."""

    coordinates: np.ndarray
    weights: np.ndarray


def train(
    labelled_docs: DataFrame,
    schedule: Hyperparameters = Hyperparameters(),
    shard_bytes: int = SHARD_BYTES,
    max_coordinates: int = MAX_COORDINATES,
) -> Model:
    """Train on the full `text` of every row where `toxic` is 0 or 1. Other columns are ignored.

    Null text is treated as empty. Identical texts are deduplicated into one example with their mean
    label, so duplicates cannot dominate training. With no examples, the model has no weights. At
    most `max_coordinates` coordinates are collected to the driver and broadcast; above that limit,
    those that the L1 penalty would zero first are pruned.
    """
    rows = labelled_docs.select(
        encode_utf8("text").alias("text"), col("toxic").cast("double")
    )
    examples = materialize(
        summarize(rows.filter("toxic IN (0, 1)"), ["text"], label="avg(toxic)")
    )
    total_bytes = aggregate_scalar(examples, "nvl(sum(length(text) + 64), 1)")
    num_shards = math.ceil(total_bytes / shard_bytes)
    with_shard_id = derive_columns(
        examples,
        turn="xxhash64(text)",
        shard=f"int(pmod(xxhash64(text), {num_shards}))",
    )
    shards = materialize(
        with_shard_id.repartitionById(num_shards, "shard").sortWithinPartitions(
            "shard", "turn"
        )
    )

    state = np.empty(0, np.int64), np.empty(0), np.empty(0)
    for _ in range(schedule.passes):
        broadcast_state = labelled_docs.sparkSession.sparkContext.broadcast(state)
        train_partition = partial(
            _train_shards, shared=broadcast_state, schedule=schedule
        )
        shard_states = map_batches(
            shards.drop("turn"),
            train_partition,
            "coordinate long, z double, norm double",
        )
        mean_state = summarize(
            shard_states, ["coordinate"], z=f"sum(z / {num_shards})", norm="avg(norm)"
        )
        retained_state = mean_state.filter(
            f"abs(z) >= {RETAINED_FRACTION * schedule.l1}"
        )
        top_coordinates = retained_state.orderBy(-F.abs("z"), "coordinate").limit(
            max_coordinates
        )
        state = tuple(
            column.to_numpy()
            for column in top_coordinates.toArrow().sort_by("coordinate")
        )
    coordinates = state[0]
    weights = schedule.weights(*state[1:])
    return Model(coordinates[weights != 0], weights[weights != 0])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add a `score` column with the predicted probability that the full `text` is toxic.

    Features are binary and not normalized by text length, so a single insult is not diluted in a
    long text. Null and empty texts are scored by the intercept alone, and a model with no weights
    scores every text as 0.5. Rows are scored independently, including duplicates. Other columns are
    preserved, and an empty input gives an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_partition(batches: Batches):
        coordinates, weights = broadcast_model.value
        prefilter = np.zeros(PREFILTER_SLOTS, bool)
        prefilter[coordinates % PREFILTER_SLOTS] = True
        for batch in split_batches(batches, BLOCK_BYTES):
            text_ids, indices = _lookup_feature_indices(
                _extract_distinct_features(batch["text"], prefilter), coordinates
            )
            yield [logistic(np.bincount(text_ids, weights[indices], len(batch)))]

    return with_task_columns(
        docs, score_partition, "score double", text=encode_utf8("text")
    )


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text ids, feature hashes) for each feature type. Text ids index into `texts`."""
    words = split_words(texts, NON_ALPHANUMERIC)
    text_ids = segment_ids(words.per_text)
    hashes = hash_words(words.vocabulary)[words.ids]
    yield np.arange(len(texts)), np.full(len(texts), INTERCEPT, np.uint64)
    yield text_ids, hashes
    for stem_length in STEM_BYTES:
        stems = pc.binary_slice(words.vocabulary, 0, stem_length).dictionary_encode()
        stem_hashes = ~hash_words(stems.dictionary)[stems.indices.to_numpy()]
        is_longer = words.ends - words.starts > stem_length
        yield text_ids[is_longer], stem_hashes[words.ids[is_longer]]
    for distance in DISTANCES:
        is_same_text = text_ids[:-distance] == text_ids[distance:]
        pair_hashes = combine_hashes(hashes[:-distance] + distance, hashes[distance:])
        yield text_ids[distance:][is_same_text], pair_hashes[is_same_text]


def _extract_distinct_features(
    texts: pa.Array, prefilter: np.ndarray | None = None
) -> np.ndarray:
    """Return distinct (text id, coordinate) pairs as integers with the text id in the high bits.

    If `prefilter` is given, keep only coordinates whose slot is set in that mask.
    """
    features_by_type = []
    for text_ids, hashes in _features(texts):
        coordinates = (hashes >> 64 - HASH_BITS).view(np.int64)
        selector = (
            slice(None)
            if prefilter is None
            else prefilter[coordinates & len(prefilter) - 1]
        )
        features_by_type.append(text_ids[selector] << HASH_BITS | coordinates[selector])
    features = np.sort(np.concatenate(features_by_type))
    return features[run_start_mask(features)]


def _lookup_feature_indices(
    features: np.ndarray, known_coordinates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text id and coordinate index of each feature found in `known_coordinates`."""
    coordinates = features & (1 << HASH_BITS) - 1
    indices = np.searchsorted(known_coordinates, coordinates)
    is_known = np.append(known_coordinates, -1)[indices] == coordinates
    return features[is_known] >> HASH_BITS, indices[is_known]


def _train_shards(batches: Batches, shared: Broadcast, schedule: Hyperparameters):
    """Train each shard starting from the broadcast state, and yield its updated state.

    A new feature is added only if it occurs in at least two of the shard's texts. Most occur in
    just one and would only overfit to that text.
    """
    initial_coordinates, *initial_state = shared.value
    for _, shard_batches in groupby(
        _split_by_shard(batches), lambda batch: batch["shard"][0].as_py()
    ):
        featurized = [
            (_extract_distinct_features(batch["text"]), batch["label"].to_pylist())
            for batch in shard_batches
        ]
        shard_coordinates = np.concatenate([features for features, _ in featurized])
        shard_coordinates &= (1 << HASH_BITS) - 1
        shard_coordinates.sort()
        is_run_start = run_start_mask(shard_coordinates)
        known_coordinates = np.union1d(
            initial_coordinates,
            shard_coordinates[:-1][is_run_start[:-1] & ~is_run_start[1:]],
        )
        del shard_coordinates, is_run_start

        examples = []
        for features, labels in featurized:
            text_ids, indices = _lookup_feature_indices(features, known_coordinates)
            examples += zip(
                np.split(indices, np.searchsorted(text_ids, range(1, len(labels)))),
                labels,
            )
        state = np.zeros((2, len(known_coordinates)))
        state[:, np.searchsorted(known_coordinates, initial_coordinates)] = (
            initial_state
        )
        update_state(examples * schedule.sweeps, *state, schedule)
        is_retained = abs(state[0]) >= RETAINED_FRACTION * schedule.l1
        yield known_coordinates[is_retained], *state[:, is_retained]


def _split_by_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BLOCK_BYTES):
        shard_starts = np.flatnonzero(run_start_mask(batch["shard"].to_numpy()))
        yield from (
            batch[start:end] for start, end in pairwise([*shard_starts, len(batch)])
        )
