import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderloom.llm import jobs
from orderloom.llm.mixing import assign_cyclic_weights, plan_mix, repeat_documents
from orderloom.llm.texts import word_count
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.documents import documents, make_edge_case_rows, split_words


def compute_expected_targets(sizes):
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def run_source_mix(spark, data_dir, rows):
    documents(spark, rows, "size", "target").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return jobs.source_mix(spark, str(data_dir))


def test_sampled_sizes_approximate_water_filling_targets(spark, tmp_path):
    rng = random.Random(1)
    doc_counts = {
        "hot": 3000,
        "B": 400,
        "a": 200,
        "é": 110,
        "￮": 30,
        "\U0001f600": 2,
        None: 300,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), None, source)
        for n, source in enumerate(sources)
    ]
    rows += [(len(rows), None, None, "empty")]
    source_sizes = defaultdict(int)
    sampled_sizes = defaultdict(int)
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = compute_expected_targets(source_sizes)
    for row in (actual := run_source_mix(spark, tmp_path, rows).collect()):
        assert (row.size, row.source_size) == (
            len(split_words(rows[row.doc_id][1])),
            source_sizes[row.source],
        )
        assert (
            row.target == pytest.approx(targets[row.source])
            and row.taken == row.copies * row.size <= 3 * row.size
        )
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
        sampled_sizes[row.source] += row.taken
    assert len(actual) == len(rows) and sampled_sizes == pytest.approx(
        targets, rel=0.002
    )


def test_mix_plan_includes_all_edge_case_rows(spark, tmp_path):
    mix_plan_df = run_source_mix(spark, tmp_path, make_edge_case_rows())
    assert_same_rows(
        mix_plan_df.select("doc_id", "size"),
        [(row[0], len(split_words(row[1]))) for row in make_edge_case_rows()],
    )


def test_sampling_is_deterministic_per_seed_and_uses_no_python_udfs(spark):
    docs = documents(
        spark,
        [(n, "w " * (n % 9), None, f"s{n % 4}") for n in range(400)],
        "copies",
        "place",
    )
    weights = assign_cyclic_weights(docs, [1, 2, 3])
    mix_plan_df = plan_mix(docs, weights, word_count())
    assert_same_rows(mix_plan_df, plan_mix(docs.repartition(7), weights, word_count()))
    assert sorted(mix_plan_df.collect()) != sorted(
        plan_mix(docs, weights, word_count(), seed=1).collect()
    )
    assert (
        repeat_documents(mix_plan_df).count()
        == mix_plan_df.agg(F.sum("copies")).first()[0]
    )
    assert not re.search("EvalPython|Arrow|Pandas", get_physical_plan(mix_plan_df))


def test_budget_above_capacity_samples_only_weighted_sources(spark):
    docs = documents(
        spark,
        [
            (1, "a b", None, "wanted"),
            (2, "c", None, "zero"),
            (3, "d", None, "unlisted"),
        ],
    )
    weights = spark.createDataFrame(
        [("wanted", 1.0), ("zero", 0.0), ("absent", 5.0)],
        "source string, weight double",
    )
    mix_plan_df = plan_mix(docs, weights, word_count(), budget=100, max_epochs=4)
    assert_same_rows(
        mix_plan_df.select("doc_id", "target", "copies"),
        [(1, 8.0, 4), (2, 0.0, 0), (3, 0.0, 0)],
    )


def test_handles_empty_input(spark, tmp_path):
    assert run_source_mix(spark, tmp_path, []).count() == 0
