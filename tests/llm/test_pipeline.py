"""Test that the pipeline removes exactly the bad content injected into a synthetic corpus."""

from collections import Counter
from unittest.mock import Mock

import pytest

import corpus_pipeline
from loanflow.llm.queries import WORD_VOCABULARY
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import reference_tokenize

SCHEMA = "doc_id long, text string, lang string, n_chars long"
CONFLICTING_COLUMNS = ("score", "spans", "kept", "n_hit", "document", "fingerprint")
QUESTION = generate_text(1, 20)
PASSAGE = generate_text(2, 60)
LONG = generate_text(1, 3000, "de")


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows):
        rows = [(doc_id, text, lang, len(text or "")) for doc_id, text, lang in rows]
        docs = with_conflicting_columns(
            create_documents_df(spark, rows, SCHEMA), *CONFLICTING_COLUMNS
        )
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark = create_documents_df(
            spark, [(1, QUESTION)], "item_id long, text string"
        )
        benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path), docs

    return write_corpus


def test_pipeline_applies_every_stage(spark, corpus):
    clean = {
        1: LONG,
        2: f"{generate_text(3, 80)}: {PASSAGE}",
        3: generate_text(4, 30, "es"),
        None: generate_text(5, 30),
    }
    dirty = {
        4: None,
        5: "",
        6: "12 + 34",
        7: "Съешь ещё этих булок",
        8: LONG,
        9: LONG + " mehr",
    }
    dirty |= {
        10: f"{generate_text(6, 40)}.{PASSAGE}",
        11: PASSAGE,
        12: f"{generate_text(7, 99)} {QUESTION}",
    }
    langs = {1: "de", 2: "en", 3: "es"}
    rows = [
        (doc_id, text, langs.get(doc_id)) for doc_id, text in (clean | dirty).items()
    ]
    result = corpus_pipeline.run(spark, corpus([*rows, rows[2]])[0])

    expected = clean | {10: f"{generate_text(6, 40)}."}
    assert result.count() == len(expected)
    for doc_id, row in collect_by_id(result).items():
        assert (row.text, row.n_chars) == (expected[doc_id], len(expected[doc_id]))
        assert row.token_ids == reference_tokenize(WORD_VOCABULARY, row.text)[0]
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"mine"}


def test_interrupted_run_resumes_from_named_stage(
    spark, corpus, tmp_path, monkeypatch, capsys
):
    texts = [LONG, LONG, "", f"{generate_text(7, 99, 'de')} {QUESTION}"]
    input_dir, _ = corpus([(doc_id, text, "de") for doc_id, text in enumerate(texts)])
    args = [input_dir, f"{tmp_path}/out"]
    stages = corpus_pipeline.STAGES
    stage_names = [name for name, _ in stages]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        failing_stage = (stage_names[1], Mock(side_effect=InterruptedError))
        patch.setattr(corpus_pipeline, "STAGES", [stages[0], failing_stage])
        corpus_pipeline.main(args)

    with pytest.raises(FileNotFoundError, match="not complete"):
        corpus_pipeline.main([*args, "--start", stage_names[2]])
    corpus_pipeline.main([*args, "--start", stage_names[1]])
    expected_lines = [
        f"{name} {count}" for name, count in zip(stage_names, [3, 2, 2, 1, 1])
    ]
    assert capsys.readouterr().out.splitlines() == expected_lines


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [3, 3, None]),
        ("simhash_near_dedup", [1, 3, None]),
        ("suffix_array_dedup", [1, 2, 3, 3, None]),
        ("benchmark_decontamination", [1, 2, 3, 3, None]),
        ("bpe_encoding", [1, 2, 3, 3, None]),
    ],
)
def test_each_stage_handles_null_empty_and_duplicate_rows(spark, corpus, stage, kept):
    texts = {1: None, 2: "", 3: generate_text(3, 50), None: generate_text(4, 50)}
    input_dir, docs = corpus(
        [(n, texts[n], "en" if n else None) for n in (1, 2, 3, 3, None)]
    )
    rows = dict(corpus_pipeline.STAGES)[stage](spark, docs, input_dir).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        (n, texts[n]) for n in kept
    )


def test_stages_preserve_schema_of_empty_table(spark, corpus):
    input_dir, docs = corpus([])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, input_dir).dtypes == docs.dtypes
    assert corpus_pipeline.run(spark, input_dir).collect() == []


def test_very_long_text_with_missing_lang_column_and_string_n_chars(spark, sample_book):
    shared_text = generate_text(1, 60)
    long_text = generate_text(2, 150_000)
    rows = [(1, shared_text, "mine"), (2, f"{long_text} {shared_text}", "mine")]
    docs = create_documents_df(spark, rows, "doc_id long, text string, n_chars string")
    for stage in (
        corpus_pipeline.filter_languages,
        corpus_pipeline.remove_repeated_passages,
    ):
        docs = spark.createDataFrame(stage(spark, docs, sample_book).toArrow())
    assert sorted(map(tuple, docs.collect())) == [rows[0], (2, f"{long_text} ", "mine")]
