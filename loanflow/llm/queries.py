"""Corpus queries, each taking a Spark session and a folder of Parquet tables.

Each query applies one operator to a whole table and hashes large outputs so that runs can be
compared row by row.
"""

import hashlib
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from loanflow.llm import bpe, language_model, resampling, toxicity, warc
from loanflow.llm.batches import (
    Batches,
    split_batches,
    batch_rows,
    map_batches,
    iter_rows,
)
from loanflow.llm.chat import PART_BYTES, format_conversations, decode_conversations
from loanflow.llm.collocations import top_collocations
from loanflow.llm.decontamination import find_contamination
from loanflow.llm.extraction import extract_text
from loanflow.llm.language_id import identify_language, learn_profiles
from loanflow.llm.repeats import find_repeats
from loanflow.llm.simhash import group_near_duplicates
from loanflow.llm.spans import remove_byte_spans
from loanflow.llm.top_k import quantize, top_k
from loanflow.operators.frames import project_columns
from loanflow.sources.tables import source_path
from loanflow.sources.workspace import materialize_lookup, new_run_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"

# DuckDB SQL equivalent of `nearest_vectors`.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, row_number() OVER best::INTEGER AS rank, vec_id, score
FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from `folder`."""
    return spark.read.parquet(source_path(folder, table))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles trained with 25% of documents held out."""
    docs = read(spark, folder, "documents").withColumn("held_out", _in_fold(2, of=4))
    predicted = identify_language(docs, learn_profiles(docs.filter("NOT held_out")))
    return predicted.select("doc_id", "held_out", "lang_pred", "score")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return project_columns(
        bpe.round_trip(
            read(spark, folder, "documents"), bpe.vocabulary_path(WORD_VOCABULARY)
        ),
        "doc_id",
        n_tokens="length(packed_ids) DIV 4",
        ids_sha256="sha2(packed_ids, 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's contaminated words and summarize the benchmark items they match."""
    contamination = find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    return project_columns(
        contamination,
        "doc_id",
        "n_words",
        "n_hit",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="n_hit > 0",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages, keeping first occurrences, and summarize the result per document."""
    return project_columns(
        remove_byte_spans(find_repeats(read(spark, folder, "documents"))),
        "doc_id",
        n_bytes="bigint(nvl(octet_length(text), 0))",
        n_removed="bigint(nvl(octet_length(text), 0) - length(kept))",
        n_spans="bigint(size(spans))",
        kept_sha256="sha2(kept, 256)",
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood using a model trained with 10% of documents held out."""
    docs = read(spark, folder, "documents")
    held_out = _in_fold(0, of=10)
    model = language_model.train(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def archived_pages(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads, then read back each page's record."""
    archive_dir = output_dir or new_run_path(spark, "archived_pages")
    records = warc.read_records(
        warc.write_archives(read(spark, folder, "pages"), archive_dir), archive_dir
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantized inner product."""
    vectors = quantize(read(spark, folder, "embeddings"))
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_text(read(spark, folder, "pages"))
    return project_columns(
        extracted, "page_id", "url", "text", n_chars="bigint(length(text))"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read(spark, folder, "documents"))
    hex_fingerprint = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return project_columns(groups, "doc_id", hex_fingerprint, "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 20% of documents held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = _in_fold(0, of=5)
    labels = read(spark, folder, "labels").select("doc_id", "toxic").filter(~held_out)
    scored = toxicity.score(
        docs, toxicity.train(docs.join(materialize_lookup(labels), "doc_id"))
    )
    predicted = expr("int(score >= 0.5) AS predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language."""
    return top_collocations(read(spark, folder, "documents"))


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each document towards the benchmark's unigram distribution, and rank those sampled."""
    docs = read(spark, folder, "documents")
    features = resampling.HashedNgramFeatures(shortest=1, longest=1)
    model = resampling.fit_importance_model(
        docs, read(spark, folder, "benchmark"), features
    )
    sampled = resampling.sample_by_weight(
        resampling.with_importance_weights(docs, model),
        percent=10,
        min_words=20,
        seed=2024,
    )
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")


def conversation_digests(turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Format and decode conversations, then hash the turns and loss text of each.

    Single-row conversations are hashed without another shuffle. SHA-256 is sequential, so the
    parts of long conversations are repartitioned, sorted and hashed incrementally.
    """
    vocab_path = bpe.vocabulary_path(BYTE_VOCABULARY)
    parts = project_columns(
        decode_conversations(
            format_conversations(turns, vocab_path, part_bytes=part_bytes), vocab_path
        ),
        "conv_id",
        "part",
        "is_long",
        "loss_text",
        n_turns="bigint(size(turns))",
        text=r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')",
        formatted_chars="bigint(length(formatted))",
    )
    single_part_digests = project_columns(
        parts.filter("NOT is_long"),
        "conv_id",
        "n_turns",
        turns_sha256="sha2(text, 256)",
        loss_chars="bigint(length(loss_text))",
        loss_sha256="sha2(loss_text, 256)",
        formatted_chars="formatted_chars",
    )
    multipart_digests = map_batches(
        parts.filter("is_long")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part"),
        lambda batches: batch_rows(_digest_conversations(batches)),
        f"conv_id {dict(parts.dtypes)['conv_id']}, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long",
    )
    return single_part_digests.unionByName(multipart_digests)


def _digest_conversations(batches: Batches):
    for conv_id, parts in groupby(
        iter_rows(split_batches(batches, PART_BYTES)), itemgetter("conv_id")
    ):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            turns_hash.update(part["text"].encode())
            loss_hash.update(part["loss_text"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["loss_text"])
            formatted_chars += part["formatted_chars"]
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `of` folds. Null ids belong to no fold."""
    return expr(f"crc32(CAST(doc_id AS string)) % {of} <=> {fold}")
