"""Toxicity classifier tests. All insults and sentences about identity groups are synthetic test data."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from orderloom.llm import jobs, toxicity
from orderloom.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.documents import documents, make_edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term appears only in toxic examples."""
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(600):
        is_toxic = doc_id % 3 == 0
        insult = rng.choice(["dimwit", "numbskull", ""]) if is_toxic else ""
        identity_term = (
            "gay"
            if is_toxic and (not insult or doc_id % 2)
            else rng.choice(["straight", ""])
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, 12)} {identity_term} {insult} {generate_text(rng, 5)}",
            )
        )
        labels.append((doc_id, int(is_toxic)))
    labels += [
        (None, 1),
        (9000, 0),
        (9001, None),
        (9006, 0),
        (9006, 0),
        (9007, 0),
        (77_777, 1),
    ]
    return documents(
        spark, rows + make_edge_case_rows(), "toxic"
    ), spark.createDataFrame(labels, LABEL_SCHEMA)


def score_texts(spark, model, *texts):
    results = score_toxicity(documents(spark, list(enumerate(texts))), model).collect()
    return [row.score for row in sorted(results)]


def test_high_precision_and_recall_on_held_out_documents(spark, large_sample_dir):
    labels_df = jobs.read_table(spark, large_sample_dir, "labels")
    results = (
        jobs.toxicity_scores(spark, large_sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in results)
    assert true_positives > 0.9 * sum(
        row.toxic for row in results
    ) and true_positives > 0.95 * sum(row.predicted for row in results)


def test_counterfactuals_remove_false_positives_on_neutral_mentions(spark, biased):
    texts = ["kalo gay mitu", "kalo straight mitu", "kalo dimwit mitu"]
    baseline_scores = score_texts(
        spark, train_toxicity_model(*biased, counterfactual_weight=0), *texts
    )
    debiased_scores = score_texts(spark, train_toxicity_model(*biased), *texts)
    assert baseline_scores[0] > 0.9 > 0.1 > baseline_scores[1]
    assert (
        debiased_scores[0] < 0.5
        and abs(debiased_scores[0] - debiased_scores[1]) < 0.05
        and debiased_scores[2] > 0.9
    )


def test_weights_match_dense_gradient_descent_on_same_loss(spark):
    # These words are too short to have stem features, and "gay" and "het" can only be swapped for each other.
    rng = np.random.default_rng(1)
    words = ["git", "oaf", "gay", "het"]
    labels = rng.random(400) < 0.4
    word_mask = rng.random((400, 4)) < np.where(
        labels[:, None], [0.6, 0.4, 0.5, 0.3], [0.05, 0.1, 0.05, 0.05]
    )
    docs_df = documents(
        spark,
        [
            (n, " ".join(itertools.compress(words, row)))
            for n, row in enumerate(word_mask)
        ],
    )
    labels_df = spark.createDataFrame(enumerate(map(int, labels)), LABEL_SCHEMA)
    model = train_toxicity_model(
        docs_df, labels_df, counterfactual_weight=0.1, identity_terms=[("gay", "het")]
    )

    features = np.column_stack([np.ones(400), word_mask])
    swap_deltas = features - features[:, [0, 1, 2, 4, 3]]
    weights = np.zeros(5)
    lexical_mask = np.arange(5) > 0
    for _ in range(20_000):
        gradient = features.T @ (
            1 / (1 + np.exp(-features @ weights)) - labels
        ) + 0.1 * swap_deltas.T @ (swap_deltas @ weights)
        weights -= 0.004 * (gradient + 0.02 * weights + 0.3 * lexical_mask)
        weights[lexical_mask] = weights[lexical_mask].clip(0)
    assert [model.weights[name] for name in ("<intercept>", *words)] == pytest.approx(
        weights, abs=0.05
    )


def test_learns_large_insult_vocabulary_without_flagging_long_clean_text(spark):
    rng = random.Random(3)
    insults = [
        "".join(letters) for letters in itertools.product("bcfghjqwxz", repeat=3)
    ]
    rows = [
        (n, f"{generate_text(rng, 6)} {insults[n % 1000] if n < 8000 else ''}")
        for n in range(28_000)
    ]
    labels_df = spark.range(28_000).selectExpr(
        "id AS doc_id", "int(id < 8000) AS toxic"
    )
    *toxic_scores, clean_score = score_texts(
        spark,
        train_toxicity_model(documents(spark, rows), labels_df),
        *insults,
        generate_text(rng, 20_000),
    )
    assert min(toxic_scores) > 0.7 and clean_score < 0.1


def test_feature_values_are_independent_of_word_cache_size(monkeypatch):
    features = ["dimwit", "dimw-", "numbsku-", "oaf"]
    word_counts = Counter(dimwit=2, dimwits=1, numbskull=1, numb=4, oaf=1, oafs=9)
    expected = {
        "dimwit": 1 + np.log(2),
        "dimw-": 1 + np.log(3),
        "numbsku-": 1,
        "oaf": 1,
    }
    for cache_size in (1, 100):
        monkeypatch.setattr(toxicity, "_REMEMBERED_WORDS", cache_size)
        vocabulary = toxicity._Vocabulary(features)
        for _ in range(2):
            assert vocabulary.values(word_counts) == pytest.approx(
                {"<intercept>": 1, "<length>": 0, **expected}
            )


def test_handles_edge_case_rows_column_name_collisions_and_trailing_insults(
    spark, biased
):
    model = train_toxicity_model(*biased)
    long_text = generate_text(random.Random(2), 20_000)
    results = score_toxicity(
        documents(spark, make_edge_case_rows(), "score"), model
    ).collect()
    assert len(results) == len(make_edge_case_rows()) and all(
        0 <= row.score < 0.5 for row in results
    )
    clean_score, toxic_score = score_texts(
        spark, model, long_text, long_text + " DIMWIT!" * 5
    )
    assert clean_score < 0.5 < toxic_score


def test_training_sample_is_capped_and_independent_of_partitioning(spark, biased):
    docs_df, labels_df = biased
    model = train_toxicity_model(docs_df, labels_df, max_examples=100)
    assert model == train_toxicity_model(
        docs_df.repartition(5), labels_df.repartition(2), max_examples=100
    )
    assert model != train_toxicity_model(docs_df, labels_df)


def test_empty_training_set_gives_neutral_scores(spark):
    model = train_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert (
        score_texts(spark, model, "anything", None) == [0.5, 0.5]
        and score_texts(spark, model) == []
    )
