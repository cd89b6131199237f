"""From raw documents to token ids: filter by language, deduplicate, decontaminate and encode.

Every stage except the last preserves its input columns, regardless of their names. Each stage's
output is written to Parquet before the next stage reads it. Texts are never truncated, and all
stages accept an empty table.

    spark-submit corpus_pipeline.py tables/ out/ [--start STAGE]
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, size, struct, when

from loanflow.llm import bpe
from loanflow.llm.decontamination import find_contamination
from loanflow.llm.language_id import filter_identified, learn_profiles
from loanflow.llm.queries import WORD_VOCABULARY, read
from loanflow.llm.repeats import find_repeats
from loanflow.llm.shuffles import shuffle_cleanup
from loanflow.llm.simhash import drop_near_duplicates
from loanflow.llm.spans import remove_text_spans
from loanflow.session import build_session
from loanflow.sources.folders import exists
from loanflow.sources.tables import source_path, store
from loanflow.sources.workspace import new_run_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the labelled languages.

    Rows with a null `lang` are excluded from training but still filtered. If there are no labels
    or no `lang` column, every text containing a letter is kept. Duplicate rows are preserved.
    """
    labelled_df = (
        docs
        if "lang" in docs.columns
        else docs.withColumn("lang", expr("string(NULL)"))
    )
    return filter_identified(
        _wrap_input_rows(docs), learn_profiles(labelled_df)
    ).select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one copy of each group's lowest-id document.

    Null and empty texts count as duplicates of each other. A row with a null id is kept only if
    all ids in its group are null. Distinct texts that tie for the lowest id are all kept.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and drop documents left blank as a result.

    Null or empty texts and rows with a null id are unchanged. Duplicate rows get identical edits.
    An integer `n_chars` column is recomputed and keeps its type; a non-integer one is unchanged.
    """
    trimmed_df = remove_text_spans(find_repeats(_wrap_input_rows(docs)))
    has_repeats = size("spans") > 0
    kept_text = col("kept")
    document = col("document")
    updated_doc = document.withField("text", kept_text)
    if (dtype := dict(docs.dtypes).get("n_chars")) in (
        "tinyint",
        "smallint",
        "int",
        "bigint",
    ):
        updated_doc = updated_doc.withField(
            "n_chars", length(kept_text).try_cast(dtype)
        )
    filtered_df = trimmed_df.filter(~has_repeats | kept_text.rlike(r"\S"))
    return filtered_df.select(
        when(has_repeats, updated_doc).otherwise(document).alias("d")
    ).select("d.*")


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop whole documents that overlap the benchmark, since text around a match may also leak it.

    Null and empty texts never match and are kept. Rows are checked independently, regardless of id.
    """
    contamination_df = find_contamination(
        _wrap_input_rows(docs), read(spark, sf_dir, "benchmark")
    )
    return contamination_df.filter("n_hit = 0").select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids` and their count, `n_tokens`. Null and empty texts produce no tokens."""
    encoded_df = bpe.encode(docs, bpe.vocabulary_path(WORD_VOCABULARY))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    start: str | None = None,
) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each output under its stage name.

    A rerun overwrites those tables. To resume, pass a stage name as `start`. That stage reads the
    previous stage's output from `output_dir`; `FileNotFoundError` is raised if it is incomplete.
    """
    output_dir = output_dir or new_run_path(spark, "corpus_pipeline")
    stage_names = [name for name, _ in STAGES]
    start_idx = stage_names.index(start) if start else 0
    input_path = (
        f"{output_dir}/{stage_names[start_idx - 1]}"
        if start_idx
        else source_path(sf_dir, "documents")
    )
    if start_idx and not exists(spark, f"{input_path}/_SUCCESS"):
        raise FileNotFoundError(
            f"cannot start from {start}, since {input_path} is not complete"
        )
    docs = spark.read.parquet(input_path)
    for name, transform in STAGES[start_idx:]:
        stage_df = transform(spark, docs, sf_dir)
        with shuffle_cleanup(spark):
            docs = store(stage_df, f"{output_dir}/{name}")
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and print the document count after each stage."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for one table per stage")
    parser.add_argument("--start", choices=dict(STAGES), help="the stage to go on from")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run(spark, args.tables, args.output, args.start)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.output}/{name}").count())


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in a struct to avoid column collisions."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


if __name__ == "__main__":
    main()
