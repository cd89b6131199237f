"""Score texts with a hashed maximum-entropy language model trained on the corpus itself.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end-of-sequence (EOS) token is
appended per text. Out-of-vocabulary (OOV) words map to a single outcome with a fixed, smoothed
probability. The remaining probability mass is factored as

    P(token | context) = P(class | context) * P(slot | class, context) * P(token | slot).

The most frequent words get dedicated slots. Other words are hashed into shared slots by suffix and
weighted by their smoothed counts, which stay in a Spark table because the vocabulary is unbounded.

Training uses synchronous gradient ascent. Texts are encoded as slot ids and written once,
partitioned into one mini-batch per step. Tasks compute partial gradients using the same weights,
and Spark sums the rows they touched. The sums are independent of partitioning, so adding tasks
speeds up training without changing the model.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from loanflow.llm.arrays import flatten_bytes, to_list_array, segment_sums
from loanflow.llm.batches import (
    Batches,
    with_task_columns,
    split_batches,
    coalesce_batches,
    batch_rows,
    map_batches,
    encode_utf8,
)
from loanflow.llm.shuffles import shuffle_cleanup, materialize
from loanflow.llm.softmax import BOUNDARY, Architecture, GradientAscent, FactoredSoftmax
from loanflow.llm.words import (
    WHITESPACE,
    TokenizedWords,
    lookup_word_indices,
    split_words,
)
from loanflow.operators.frames import (
    derive_columns,
    null_safe_join,
    aggregate_scalar,
    project_columns,
    summarize,
)
from loanflow.sources.tables import store
from loanflow.sources.workspace import new_scratch_path

SMOOTHING = 0.1
# A word is common if its relative frequency exceeds 1 / `MAX_COMMON_WORDS` per `WORD_BYTES` of its
# length. This bounds both the number of common words and their total size, even with long words.
MAX_COMMON_WORDS = 1 << 22
WORD_BYTES = 24
BLOCK_BYTES = 4 << 20
COUNT_BATCH_ROWS = 1_000_000
STEPS = 8
# Tokens per task: the minimum that justifies shuffling its gradient stats, and the target maximum.
MIN_TASK_TOKENS = 1 << 21
MAX_TASK_TOKENS = 1 << 24
CHUNK_ROWS = 512
CHUNKS_PER_BATCH = 16
TEAM_SIZE = 1024
CODEC = "zstd"
GRADIENT_STATS_SCHEMA = "chunk int, team int, rows binary, tallies binary"
PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_common long, base double, gain double, "
    "rare array<struct<word: binary, gain: float>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` covers the full vocabulary; all other fields are bounded in size.

    `common` holds the most frequent words by descending count, and `masses` the smoothed count of
    each slot.
    """

    shape: Architecture
    counts: DataFrame
    common: pa.Table
    texts: int
    tokens: int
    masses: np.ndarray
    weights: np.ndarray


def train(
    docs: DataFrame, shape: Architecture = Architecture(), steps: int = STEPS
) -> LanguageModel:
    """Train for one epoch on the full `text` of every row, using `steps` weight updates.

    Null texts are treated as empty, and rows are not deduplicated. Counts are exact; row order and
    partitioning affect the weights only through floating-point rounding. If the input is empty,
    every token is OOV.
    """
    texts = docs.select(encode_utf8("text").alias("text"))
    partial_counts = map_batches(texts, _count_words, "word binary, count long")
    counts = materialize(summarize(partial_counts, ["word"], count="sum(count)"))
    n_texts = texts.count()
    n_tokens = n_texts + aggregate_scalar(counts, "coalesce(sum(count), 0)")

    is_common = f"count > {n_tokens // MAX_COMMON_WORDS + 1} * ceil(length(word) / {WORD_BYTES})"
    common = counts.filter(is_common).toArrow()
    common = common.sort_by([("count", "descending"), ("word", "ascending")])
    shortlist = pa.array(
        common["word"][: _count_dedicated_slots(shape)].to_pylist(), pa.binary()
    )

    masses = _compute_slot_masses(counts, shortlist, shape)
    masses[BOUNDARY] = n_texts + SMOOTHING if n_texts else 0
    texts_with_step = derive_columns(texts, step=f"int(pmod(xxhash64(text), {steps}))")
    encode = partial(_encode, shape=shape, shortlist=shortlist)
    encoded = map_batches(texts_with_step, encode, "step int, slots binary")
    minibatches = store(encoded, new_scratch_path(docs.sparkSession), ["step"])
    optimizer = GradientAscent(shape)
    for step in range(steps):
        minibatch = minibatches.filter(f"step = {step}").select("slots")
        optimizer.step(
            _aggregate_gradient_stats(
                minibatch, n_tokens // steps, shape, masses, optimizer.weights
            )
        )
    return LanguageModel(
        shape, counts, common, n_texts, n_tokens, masses, optimizer.weights
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row.

    `score` is the log10 probability of the full text under the model, and `base_score` is the
    smoothed unigram baseline. A null or empty text is scored as a single EOS token. Ids may be
    null or duplicated, and other columns are ignored.

    Common words use a broadcast lookup. Only rare words are joined, which avoids skew on hot keys.
    """
    model_state = (model.common, model.texts, model.masses, model.weights)
    task = partial(
        _score,
        shape=model.shape,
        parts=docs.sparkSession.sparkContext.broadcast(model_state),
    )
    scored = with_task_columns(
        docs.select("doc_id", "text"),
        task,
        PARTIAL_SCORE_SCHEMA,
        text=encode_utf8("text"),
    )
    scored = materialize(
        scored.drop("text").withColumn("row", monotonically_increasing_id())
    )

    rare_matches = null_safe_join(
        project_columns(scored, "row", "inline(rare)"), model.counts, ["word"], "inner"
    )
    rare_scores = summarize(
        rare_matches,
        ["row"],
        n_rare="count(*)",
        rare_base=f"sum(log10(count / {SMOOTHING}D + 1))",
        rare_gain="sum(gain)",
    )
    totals = project_columns(
        scored.join(rare_scores, "row", "left"),
        "doc_id",
        "n_tokens",
        n_known="n_common + coalesce(n_rare, 0)",
        base_score="base + coalesce(rare_base, 0)",
        score="base + gain + coalesce(rare_base + rare_gain, 0)",
    )
    return derive_columns(totals, perplexity="pow(10, -score / n_tokens)")


def _count_dedicated_slots(shape: Architecture) -> int:
    """Return the number of single-word slots. The last quarter of the slots is shared."""
    return shape.slots * 3 // 4 - 1


def _assign_word_slots(
    words: pa.Array, ranks: np.ndarray, shape: Architecture
) -> np.ndarray:
    """Assign each word a slot by frequency rank, falling back to a hash of its last two bytes."""
    data, offsets = flatten_bytes(words)
    last_idx = offsets[1:] - 1
    suffix_hash = data[last_idx] + 31 * data[
        np.maximum(last_idx - 1, offsets[:-1])
    ].astype(np.int64)
    n_dedicated = _count_dedicated_slots(shape)
    shared_slots = n_dedicated + suffix_hash % (shape.slots // 4)
    return (
        BOUNDARY
        + 1
        + np.where((ranks >= 0) & (ranks < n_dedicated), ranks, shared_slots)
    )


def _expand_with_eos(
    vocab_values: np.ndarray, words: TokenizedWords, end: float
) -> np.ndarray:
    """Map each token to its entry in `vocab_values`, appending `end` for each text's EOS token."""
    return np.insert(vocab_values[words.ids], np.cumsum(words.per_text), end)


def _count_words(batches: Batches):
    def iter_block_counts() -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, BLOCK_BYTES):
            words = split_words(block["text"], WHITESPACE)
            yield pa.record_batch(
                {"word": words.vocabulary, "count": np.bincount(words.ids)}
            )

    for counts in coalesce_batches(iter_block_counts(), COUNT_BATCH_ROWS):
        words = counts["word"].dictionary_encode()
        totals = np.bincount(words.indices.to_numpy(), counts["count"].to_numpy())
        yield words.dictionary, totals.astype(np.int64)


def _compute_slot_masses(
    counts: DataFrame, shortlist: pa.Array, shape: Architecture
) -> np.ndarray:
    def assign_slots(batches: Batches):
        for batch in batches:
            words = batch["word"]
            yield _assign_word_slots(
                words, lookup_word_indices(shortlist, words), shape
            ), batch["count"]

    slot_counts = map_batches(counts, assign_slots, "slot int, count long")
    masses = np.zeros(shape.slots)
    for row in summarize(
        slot_counts, ["slot"], tokens="sum(count)", words="count(*)"
    ).collect():
        masses[row.slot] = row.tokens + SMOOTHING * row.words
    return masses


def _encode(batches: Batches, shape: Architecture, shortlist: pa.Array):
    """Encode texts as EOS-terminated slot ids, concatenated per block and training step."""
    for block in split_batches(batches, BLOCK_BYTES):
        words = split_words(block["text"], WHITESPACE)
        slots = _assign_word_slots(
            words.vocabulary, lookup_word_indices(shortlist, words.vocabulary), shape
        )
        slots = _expand_with_eos(slots, words, BOUNDARY).astype(
            np.min_scalar_type(shape.slots)
        )
        text_steps = block["step"].to_numpy()
        steps, token_steps = np.unique(text_steps), np.repeat(
            text_steps, words.per_text + 1
        )
        yield steps, [slots[token_steps == step].tobytes() for step in steps]


def _aggregate_gradient_stats(
    share: DataFrame,
    tokens: int,
    shape: Architecture,
    masses: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Sum gradient statistics over the mini-batch `share`, which has roughly `tokens` tokens.

    Uses two-level tree aggregation above `TEAM_SIZE` tasks. Each task emits at most one table, so
    the reduce stages need no more tasks than the map stage.
    """
    sc = share.sparkSession.sparkContext
    n_tasks = min(sc.defaultParallelism, tokens // MIN_TASK_TOKENS)
    n_tasks = max(n_tasks, tokens // MAX_TASK_TOKENS + 1)
    broadcast_weights = sc.broadcast(weights)
    compute_stats = partial(
        _compute_gradient_stats, shape=shape, masses=masses, weights=broadcast_weights
    )
    chunks = map_batches(share.coalesce(n_tasks), compute_stats, GRADIENT_STATS_SCHEMA)
    for keys in [["chunk", "team"], ["chunk"]] if n_tasks > TEAM_SIZE else [["chunk"]]:
        repartitioned = chunks.repartition(*keys).coalesce(n_tasks)
        chunks = map_batches(
            repartitioned,
            lambda batches: _serialize_sparse_chunks(
                _sum_sparse_chunks(batches, shape)
            ),
            GRADIENT_STATS_SCHEMA,
        )
    with shuffle_cleanup(share.sparkSession):
        totals = _sum_sparse_chunks(chunks.toArrow().to_batches(), shape)
    broadcast_weights.destroy()
    return np.concatenate([totals[start] for start in _split_into_chunks(weights)])[
        : len(weights)
    ]


def _compute_gradient_stats(
    batches: Batches, shape: Architecture, masses: np.ndarray, weights: Broadcast
):
    softmax = FactoredSoftmax(shape, masses, weights.value)
    totals = shape.zero_tallies()
    for block in split_batches(batches, BLOCK_BYTES // 2, "slots"):
        slots = np.frombuffer(
            flatten_bytes(block["slots"])[0], np.min_scalar_type(shape.slots)
        )
        softmax.tally(
            slots, np.diff(np.flatnonzero(slots == BOUNDARY), prepend=-1), totals
        )
    return _serialize_sparse_chunks(_split_into_chunks(totals))


def _split_into_chunks(table: np.ndarray) -> dict[int, np.ndarray]:
    """Split an array into chunks of up to `CHUNK_ROWS` rows, keyed by starting row index."""
    return {
        start: table[start : start + CHUNK_ROWS]
        for start in range(0, len(table), CHUNK_ROWS)
    }


def _serialize_sparse_chunks(chunks: dict[int, np.ndarray]):
    """Serialize active rows as `GRADIENT_STATS_SCHEMA`. Sparse observed counts compress well."""
    task_group = TaskContext.get().partitionId() // TEAM_SIZE

    def iter_compressed_chunks() -> Iterator[tuple]:
        for start, stats in chunks.items():
            active_rows = np.flatnonzero(stats[:, 0].any(axis=1)).astype(np.int16)
            if len(active_rows):
                compressed = pa.compress(
                    stats[active_rows].tobytes(), CODEC, asbytes=True
                )
                yield start, task_group, active_rows.tobytes(), compressed

    return batch_rows(iter_compressed_chunks(), CHUNKS_PER_BATCH)


def _sum_sparse_chunks(batches: Batches, shape: Architecture) -> dict[int, np.ndarray]:
    """Sum `GRADIENT_STATS_SCHEMA` records by chunk. Missing chunks default to zeros."""
    totals = defaultdict(lambda: np.zeros((CHUNK_ROWS, 2, shape.width), np.float32))
    for batch in batches:
        for start, rows, compressed in zip(
            batch["chunk"], batch["rows"], batch["tallies"]
        ):
            chunk = totals[start.as_py()]
            active_rows = np.frombuffer(rows.as_buffer(), np.int16)
            values = pa.decompress(
                compressed.as_buffer(), len(active_rows) * chunk[0].nbytes, CODEC
            )
            chunk[active_rows] += np.frombuffer(values, np.float32).reshape(
                -1, 2, shape.width
            )
    return totals


def _score(batches: Batches, shape: Architecture, parts: Broadcast):
    """Compute partial scores with rare words treated as OOV, and emit those words for the join.

    A token's `gain` is the log10 ratio of its slot's probability in context to the slot's prior.
    """
    common, n_texts, masses, weights = parts.value
    softmax = FactoredSoftmax(shape, masses, weights)
    log_prior = np.log10(softmax.prior)
    total_mass = masses.sum() + SMOOTHING
    common_words = common["word"].combine_chunks()
    common_counts = np.append(common["count"].to_numpy(), 0)
    for block in split_batches(batches, BLOCK_BYTES):
        words = split_words(block["text"], WHITESPACE)
        ranks = lookup_word_indices(common_words, words.vocabulary)
        slots = _expand_with_eos(
            _assign_word_slots(words.vocabulary, ranks, shape), words, BOUNDARY
        )
        lengths = words.per_text + 1
        gain = softmax.log10_probabilities(slots, lengths) - log_prior[slots]
        counts = _expand_with_eos(common_counts[ranks], words, n_texts)
        rare_ids = _expand_with_eos(
            np.where(ranks < 0, np.arange(len(ranks)), -1), words, -1
        )
        is_rare = rare_ids >= 0
        rare_fields = [
            words.vocabulary.take(rare_ids[is_rare]),
            pa.array(gain[is_rare], pa.float32()),
        ]
        yield (
            lengths,
            segment_sums(counts > 0, lengths),
            segment_sums(np.log10((counts + SMOOTHING) / total_mass), lengths),
            segment_sums(gain * (counts > 0), lengths),
            to_list_array(
                pa.StructArray.from_arrays(rare_fields, ["word", "gain"]),
                segment_sums(is_rare, lengths),
            ),
        )
