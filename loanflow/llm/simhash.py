"""Near-duplicate clustering with SimHash (Charikar, 2002) and a byte-position inverted index.

Two fingerprints within Hamming distance `d` agree in at least `8 - d` of their eight bytes. The
index holds a posting list of fingerprints per (position, byte). Pairs that share at least that many
lists become candidates, and their distance is then verified.

Each posting list of a global index would hold 1/256 of the corpus. The index is therefore sharded
into buckets (cells) of fingerprints that agree on a subset of bits, chosen so that any two within
distance `d` share a bucket.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat_ws, explode, lit, xxhash64

from loanflow.llm.arrays import segment_ids, concat_ranges, run_start_mask
from loanflow.llm.batches import (
    Batches,
    with_task_columns,
    split_batches,
    map_batches,
    temp_column_name,
    encode_utf8,
)
from loanflow.llm.shuffles import shuffle_cleanup, materialize, split_crowded
from loanflow.llm.words import iter_word_chunks
from loanflow.operators.frames import project_columns, salted_join, summarize
from loanflow.operators.graphs import find_connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
MAX_BUCKET_SIZE = 256
BLOCK_BYTES = 4 << 20
SHARD_ROWS = 2048
BUCKET_SCHEMA = "mask long, bits long, fingerprint long"


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add `fingerprint`: a 64-bit SimHash, the bitwise majority of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. Repeated shingles count each time.
    A text shorter than `shingle_words` is one shingle. Null texts and texts without words get 0.
    """

    def compute_fingerprints(batches: Batches):
        for block in split_batches(batches, BLOCK_BYTES):
            yield [
                [
                    _compute_simhash(text, shingle_words)
                    for text in block["text"].to_pylist()
                ]
            ]

    return with_task_columns(
        docs, compute_fingerprints, "fingerprint long", text=encode_utf8("text")
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint` and `component_id` for every input row.

    `component_id` is the smallest `doc_id` in the row's connected component, where edges link
    fingerprints within `max_distance` bits. Rows with a null id are linked like any other, and a
    component of only such rows has a null id. Duplicate rows are preserved and other columns are
    ignored. Texts are never truncated, and empty input produces empty output.
    """
    hashed_docs = docs.select(
        "doc_id", "text", xxhash64(encode_utf8("text")).alias("text_hash")
    )
    return group_fingerprints(
        materialize(with_fingerprints(hashed_docs, shingle_words).drop("text")),
        max_distance,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate group, with all its columns.

    Exact duplicates are kept once. Different texts that tie for a group's smallest id are all kept.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    join_key = temp_column_name()
    representatives = groups.filter("doc_id <=> component_id")
    representatives = materialize(
        representatives.select(concat_ws(" ", "doc_id", "text_hash").alias(join_key))
    )
    keyed_docs = docs.withColumn(
        join_key, concat_ws(" ", "doc_id", xxhash64(encode_utf8("text")))
    )
    return (
        keyed_docs.dropDuplicates([join_key])
        .join(representatives, join_key, "semi")
        .drop(join_key)
    )


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, crowd: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Add `component_id` to a materialized DataFrame with `doc_id` and `fingerprint` columns.

    Fingerprints are deduplicated before indexing. Buckets with more than `crowd` fingerprints are
    split to reduce skew, without losing any edges.
    """
    if not 0 <= max_distance < 8 or crowd < 2**max_distance:
        raise ValueError(
            "the distance must be from 0 to 7, and crowd at least 2 to its power"
        )
    distinct_fingerprints = materialize(
        summarize(df, ["fingerprint"], first_id="min(doc_id)")
    )
    masks = array(
        *(lit(mask).cast("long") for mask in _build_initial_masks(max_distance))
    )
    buckets = distinct_fingerprints.select(explode(masks).alias("mask"), "fingerprint")
    buckets = project_columns(
        buckets, "mask", "mask & fingerprint AS bits", "fingerprint"
    )
    split = partial(_split_buckets, distance=max_distance)
    buckets = split_crowded(buckets, ["mask", "bits"], crowd, repeat(split))

    shards = buckets.repartition("mask", "bits").sortWithinPartitions("mask", "bits")
    edges = map_batches(
        shards,
        partial(_find_near_duplicate_edges, distance=max_distance),
        "a long, b long",
    )
    with shuffle_cleanup(df.sparkSession):
        roots = find_connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )

    members = distinct_fingerprints.join(roots, "fingerprint", "left")
    members = materialize(
        project_columns(
            members, "fingerprint", "first_id", root="nvl(root, fingerprint)"
        )
    )
    component_ids = summarize(members, ["root"], component_id="min(first_id)")
    labeled_members = salted_join(
        members, component_ids, "root", "inner", vary=["fingerprint"]
    )
    return salted_join(
        df,
        labeled_members.drop("root", "first_id"),
        "fingerprint",
        "left",
        vary=["doc_id"],
    )


def _compute_simhash(text: bytes, size: int) -> int:
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in iter_word_chunks(text):
        words = words[max(len(words) - size + 1, 0) :] + chunk
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return int.from_bytes(
            xxhash.xxh64_digest(b" ".join(words), SEED), "big", signed=True
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _split_free_bits(mask: int, parts: int) -> list[int]:
    """Split the unset bits of a signed 64-bit mask, in order, into `parts` masks of similar size."""
    free_bits = np.array(
        [1 << bit for bit in range(64) if not mask >> bit & 1], np.uint64
    )
    return [int(part.sum().view(np.int64)) for part in np.array_split(free_bits, parts)]


def _build_initial_masks(distance: int) -> list[int]:
    """Split the 64 bits into `distance + 2` parts and return a mask for each pair of parts.

    By the pigeonhole principle, flipping `distance` bits leaves at least two parts unchanged.
    """
    return [
        left | right
        for left, right in combinations(_split_free_bits(0, distance + 2), 2)
    ]


def _split_buckets(cells: DataFrame, distance: int) -> DataFrame:
    """Split each bucket by extending its mask with each of `distance + 1` parts of its free bits.

    Near-duplicates agree on at least one part, so they still share a bucket. Repeated splitting
    terminates because a bucket with `n` free bits holds at most `2 ** n` distinct fingerprints.
    """

    def refine_masks(batches: Batches):
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            masks, mask_indices = np.unique(
                batch["mask"].to_numpy(), return_inverse=True
            )
            parts = np.array(
                [_split_free_bits(mask, distance + 1) for mask in masks.tolist()],
                np.int64,
            )
            for refined_masks in (masks | parts.T)[:, mask_indices]:
                yield refined_masks, refined_masks & fingerprints, fingerprints

    return map_batches(cells, refine_masks, BUCKET_SCHEMA).distinct()


def _find_near_duplicate_edges(batches: Batches, distance: int):
    for shard in _iter_bucket_aligned_shards(batches):
        masks, bits, fingerprints = (column.to_numpy() for column in shard.columns)
        left, right = _find_candidate_pairs(
            masks, np.cumsum(run_start_mask(masks, bits)), fingerprints, 8 - distance
        )
        left = fingerprints[left]
        right = fingerprints[right]
        within_distance = np.bitwise_count((left ^ right).view(np.uint64)) <= distance
        yield _to_star_edges(left[within_distance], right[within_distance])


def _iter_bucket_aligned_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into shards of bounded size that end on bucket boundaries."""
    carryover = []
    for batch in batches:
        for offset in range(0, len(batch), SHARD_ROWS):
            rows = pa.concat_batches([*carryover, batch[offset : offset + SHARD_ROWS]])
            last_bucket_start = np.flatnonzero(
                run_start_mask(rows["mask"].to_numpy(), rows["bits"].to_numpy())
            )[-1]
            carryover = [rows[last_bucket_start:]]
            yield rows[:last_bucket_start]
    yield from carryover


def _find_candidate_pairs(
    masks: np.ndarray,
    bucket_ids: np.ndarray,
    fingerprints: np.ndarray,
    min_shared_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs in the same bucket that agree on at least `min_shared_bytes` positions.

    Bytes fixed by the bucket's mask match for every pair, so up to `min_shared_bytes - 1` of them
    are counted without scanning their posting lists.
    """
    n_rows = len(fingerprints)
    byte_values = fingerprints.view(np.uint8).reshape(n_rows, 8)
    is_fixed = masks.view(np.uint8).reshape(n_rows, 8) == 0xFF
    is_precounted = is_fixed & (np.cumsum(is_fixed, axis=1) < min_shared_bytes)
    row, position = np.nonzero(~is_precounted)
    posting_keys = (bucket_ids[row] * 8 + position) * 256 + byte_values[row, position]
    order = np.argsort(posting_keys, kind="stable")
    row = row[order]
    posting_keys = posting_keys[order]

    next_indices = np.arange(1, len(row) + 1)
    pairs_per_posting = (
        np.searchsorted(posting_keys, posting_keys, "right") - next_indices
    )
    packed_pairs = (
        row[segment_ids(pairs_per_posting)] << 32
        | row[concat_ranges(next_indices, pairs_per_posting)]
    )
    pairs, match_counts = np.unique(packed_pairs, return_counts=True)
    pairs = pairs[
        match_counts + is_precounted.sum(axis=1)[pairs >> 32] >= min_shared_bytes
    ]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges of each connected component to a star centered on its smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = nodes[root] != nodes
    return nodes[is_leaf], nodes[root[is_leaf]]
