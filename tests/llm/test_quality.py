import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from orderloom.llm import jobs
from orderloom.llm.quality import (
    compute_max_rejections,
    apply_cutoffs,
    calibrate_cutoffs,
    with_signals,
)
from tests.comparing import assert_same_rows
from tests.llm.documents import documents, make_edge_case_rows, split_words

LABEL_SCHEMA = "doc_id long, quality int"


def brute_force_quality_signals(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeat_positions = {
        i + n
        for i in range(len(words) - 2)
        if trigram_counts[tuple(words[i : i + 3])] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    base_failed = len(words) < 50 or 100 * len(repeat_positions) > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeat_positions),
        base_failed,
    )


def make_signals_df(spark, rows):
    """Build quality signals for documents that differ only in stratum and symbols per 1,000 characters."""
    constant_signals = {
        "n_words": 200,
        "word_chars": 1000,
        "n_capitals": 0,
        "n_lines": 1,
        "n_dup_lines": 0,
        "n_repeat_words": 0,
    }
    df = spark.createDataFrame(
        rows, "doc_id long, lang string, n_symbols long, quality int"
    )
    return df.withColumns(
        {
            name: F.lit(value)
            for name, value in (constant_signals | {"base_failed": False}).items()
        }
    )


def test_signals_match_brute_force_on_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(["a ", "é ", "b\n", "\n", "#|", "\r", " "], k=4 * n)))
        for n in range(80)
    ]
    rows += make_edge_case_rows()
    documents(spark, rows, "kept", "n_words", "rung").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [(None, 1), (9004, None), (9006, 1), (9006, 0)]
    spark.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    result_df = jobs.quality_verdicts(spark, str(tmp_path))
    assert_same_rows(
        result_df.select(result_df.columns[:7]),
        [brute_force_quality_signals(*row[:2]) for row in rows],
    )
    assert result_df.filter("kept = base_failed").count() == 0


@pytest.mark.parametrize("good", [0, 1, 58, 59, 400, 1500])
def test_binomial_bound_is_exact(good):
    rate = Fraction(1, 20)
    pmf = (
        math.comb(good, count) * rate**count * (1 - rate) ** (good - count)
        for count in range(good // 10 + 1)
    )
    assert (
        compute_max_rejections(good, 0.05, 0.05)
        == sum(p_value <= rate for p_value in accumulate(pmf)) - 1
    )


def test_binomial_bound_matches_normal_approximation_on_large_holdout():
    assert compute_max_rejections(10**9, 0.05, 0.05) == pytest.approx(
        5e7 - 1.645 * math.sqrt(4.75e7), abs=10
    )


def test_false_rejection_rate_is_bounded_per_stratum_despite_low_quality_majority(
    spark,
):
    rng = random.Random(1)
    symbol_limits = {f"s{i}": 60 + 8 * i for i in range(19)} | {None: 100}
    rows = [
        (lang, rng.randrange(limit), 1)
        for lang, limit in symbol_limits.items()
        for _ in range(600)
    ]
    rows += [
        (lang, rng.randrange(limit // 2, 2 * limit), 0)
        for lang, limit in symbol_limits.items()
        for _ in range(4000)
    ]
    rows += [("tiny", 200, 0), ("tiny", 0, 1)]
    signals = make_signals_df(spark, [(i, *row) for i, row in enumerate(rows)])
    cutoffs = calibrate_cutoffs(signals, signals.select("doc_id", "quality"))
    population = [
        (0, lang, n_symbols, 1)
        for lang, limit in symbol_limits.items()
        for n_symbols in range(limit)
    ]
    result_df = apply_cutoffs(
        make_signals_df(
            spark, [*population, (0, "tiny", 900, 0), (0, "unseen", 900, 0)]
        ),
        cutoffs,
    )
    rejection_rates = dict(
        result_df.groupBy("lang").agg(F.avg((~F.col("kept")).cast("int"))).collect()
    )
    assert rejection_rates.pop("tiny") == rejection_rates.pop("unseen") == 0
    assert max(rejection_rates.values()) <= 0.05 and sum(rejection_rates.values()) > 0.1


def test_cutoff_is_inclusive_and_handles_column_name_collisions(spark):
    holdout = make_signals_df(
        spark, [(i, "aa", 250 * (i % 2), 1 - i % 2) for i in range(400)]
    )
    # Threshold level 20 (the "rung" column) allows 50 symbols per 1,000 characters.
    cutoffs = calibrate_cutoffs(
        holdout, holdout.select("doc_id", "quality")
    ).withColumn("rung", F.lit(20))
    signals = make_signals_df(spark, [(1, "aa", 50, 1), (2, "aa", 51, 1)]).withColumn(
        "_found_key", F.lit("other")
    )
    result_df = apply_cutoffs(signals, cutoffs).select("doc_id", "kept", "_found_key")
    assert_same_rows(result_df, [(1, True, "other"), (2, False, "other")])


def test_calibrated_cutoffs_generalize_to_unseen_documents(spark, large_sample_dir):
    signals = (
        with_signals(jobs.read_table(spark, large_sample_dir, "documents"))
        .filter("NOT base_failed")
        .cache()
    )
    labels = jobs.read_table(spark, large_sample_dir, "labels")
    result_df = apply_cutoffs(
        signals, calibrate_cutoffs(signals, labels.filter("doc_id % 4 > 0"))
    )
    eval_df = result_df.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    retention_rates = dict(
        eval_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.1


def test_handles_empty_input(spark):
    signals = with_signals(documents(spark, []))
    assert (
        apply_cutoffs(
            signals, calibrate_cutoffs(signals, spark.createDataFrame([], LABEL_SCHEMA))
        ).count()
        == 0
    )
