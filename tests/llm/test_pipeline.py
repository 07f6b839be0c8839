"""Tests for the corpus pipeline. The email address in the test data is fictitious."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from orderloom.sources.scratch import materialize
from tests.llm.documents import documents, make_edge_case_rows, generate_text


def iter_stage_results(spark, docs):
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, ""))
        yield docs


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    clean_rows = [
        (n, generate_text(rng, 80, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(["aa", "bb", "cc"] * 20)
    ]
    dirty_rows = [
        (100, clean_rows[0][1].upper(), "aa", "s0"),
        (101, generate_text(rng, 80) + " ann@example.com", "aa", "s1"),
    ]
    docs = documents(
        spark,
        clean_rows + dirty_rows + make_edge_case_rows(),
        "score",
        "surrogates",
        "copies",
        "epoch",
        "a.b",
        "a``b",
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    identified_df, deduplicated_df, redacted_df, mixed_df, packed_df = (
        iter_stage_results(spark, docs)
    )

    def collect_ids(df):
        return sorted(
            -1 if row.doc_id is None else row.doc_id
            for row in df.select("doc_id").collect()
        )

    assert collect_ids(identified_df) == [
        -1,
        *range(60),
        100,
        101,
        9004,
        9006,
        9006,
        9007,
        9007,
    ]
    assert (
        collect_ids(deduplicated_df)
        == collect_ids(redacted_df)
        == [-1, *range(60), 101, 9004, 9006, 9007, 9007]
    )
    assert [row.doc_id for row in redacted_df.exceptAll(deduplicated_df).collect()] == [
        101
    ]
    assert redacted_df.filter(
        "n_chars != length(text) OR text LIKE '%ann@example.com%'"
    ).isEmpty()
    assert (
        mixed_df.subtract(redacted_df).isEmpty() and collect_ids(mixed_df).count(1) == 3
    )
    assert collect_ids(packed_df.filter("start = 0")) == collect_ids(mixed_df)
    for stage_df in (identified_df, deduplicated_df, redacted_df, mixed_df):
        assert stage_df.dtypes == docs.dtypes
        assert stage_df.select(
            "score", "surrogates", "copies", "epoch"
        ).distinct().collect() == [("other",) * 4]


def test_all_stages_handle_unlabeled_edge_cases(spark):
    docs = documents(
        spark, [(row[0], row[1], None, row[3]) for row in make_edge_case_rows()]
    )
    identified_df, *_, packed_df = iter_stage_results(spark, docs)
    assert (
        identified_df.count() == len(make_edge_case_rows()) and not packed_df.isEmpty()
    )


def test_language_score_threshold_is_inclusive(spark, monkeypatch):
    score = corpus_pipeline.MIN_LANGUAGE_SCORE - F.col("doc_id") * 1e-12
    monkeypatch.setattr(
        corpus_pipeline,
        "identify_languages",
        lambda docs, _: docs.withColumn("score", score),
    )
    docs = documents(spark, [(0, "kalo", "aa"), (1, "kalo", "aa")])
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_identified_languages(spark, docs, "").collect()
    ] == [0]


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
