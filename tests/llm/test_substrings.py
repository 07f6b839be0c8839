import hashlib
import random

import pytest
from pyspark.sql import functions as F

from orderloom.llm import jobs
from orderloom.llm.substrings import (
    DIFFERENCE_COVERS,
    filter_cross_document_keys,
    remove_repeated_passages,
)
from orderloom.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def brute_force_substring_dedup(rows, window):
    """Yield (doc_id, word count, removed word count, deduplicated text) for each row."""
    min_doc_ids = {}
    for doc_id, text, *_ in rows:
        words = split_words(text)
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            key = " ".join(words[start : start + window])
            min_doc_ids[key] = min(min_doc_ids.get(key, doc_id), doc_id)
    for doc_id, text, *_ in rows:
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if min_doc_ids[" ".join(words[start : start + window])] < doc_id:
                removed.update(range(start, start + window))
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_matches_brute_force(docs_df, rows, window, **options):
    results = remove_repeated_passages(docs_df, window, **options).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in results
    ]
    assert_same_rows(actual, list(brute_force_substring_dedup(rows, window)))
    assert all(
        row.n_removed == sum(span.end - span.start for span in row.removed_spans)
        for row in results
    )
    return results


@pytest.mark.parametrize("period, cover", DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_removes_full_windows_at_any_offset_and_keeps_shorter_passages(spark):
    rng = random.Random(1)
    rows = []
    for i in range(31 * 8):
        passage = generate_text(rng, 49 if i % 8 == 0 else 50)
        rows.append((2 * i, f"{generate_text(rng, i % 31)} {passage} first{i}"))
        rows.append(
            (2 * i + 1, f"{generate_text(rng, rng.randrange(40))} second{i}\n{passage}")
        )
    results = assert_matches_brute_force(documents(spark, rows), rows, 50)
    assert sum(row.n_removed for row in results) == 31 * 7 * 50


@pytest.mark.parametrize("window", [1, 11])
def test_handles_overlapping_matches_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(documents(spark, rows), rows, window)


def test_handles_edge_case_rows_and_column_name_collisions(spark, configured):
    rows = make_edge_case_rows()
    near_duplicates = [
        (20_000 + i, f"new  start\t{row[1]}") for i, row in enumerate(rows)
    ]
    rows += near_duplicates + [(1, rows[8][1]), (None, rows[6][1]), (2, "again " * 200)]
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        results = assert_matches_brute_force(
            documents(spark, rows, "n_words", "key", "starts"), rows, 50
        )
    texts = {row.doc_id: row.text for row in results}
    assert (texts[9000], texts[9002], texts[20_006]) == (
        None,
        rows[2][1],
        "new  start\t",
    )
    assert {(row.key, row.starts) for row in results} == {("other", "other")}


def test_salting_frequent_passages_preserves_results(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 60)
    rows = [
        (
            n,
            f"{generate_text(rng, n % 35)} {passage if n % 3 else generate_text(rng, 60)} {generate_text(rng, 5)}",
        )
        for n in range(90)
    ]
    assert_matches_brute_force(documents(spark, rows), rows, 50, part_size=4)


def test_skewed_join_key_is_spread_across_partitions(spark, configured):
    skewed_df = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.greatest("id", F.lit(3999)).alias("hash")
    )
    with configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    ):
        result_df = filter_cross_document_keys(skewed_df, ["hash"], 100, materialize)
        partition_counts = (
            result_df.groupBy(F.spark_partition_id(), "hash", "first_doc")
            .count()
            .collect()
        )
    assert {(row.hash, row.first_doc) for row in partition_counts} == {(3999, 0)}
    assert (
        sum(row["count"] for row in partition_counts) == 4000
        and max(row["count"] for row in partition_counts) < 2000
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in brute_force_substring_dedup(rows, 50)
    ]
    assert_same_rows(
        jobs.repeated_passages(spark, sample_dir).drop("removed_spans"), expected
    )
