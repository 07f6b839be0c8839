import itertools
import random

import numpy as np
import pytest

from orderloom.llm import jobs
from orderloom.llm.languages import (
    fit_mixture_weights,
    identify_languages,
    select_languages,
    train_language_model,
)
from tests.llm.documents import SYLLABLES, documents, make_edge_case_rows, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 200, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]
    return train_language_model(documents(spark, rows + make_edge_case_rows()))


def predict_languages(spark, model, *texts):
    predictions = identify_languages(
        documents(spark, list(enumerate(texts))), model
    ).collect()
    return sorted(predictions, key=lambda row: row.doc_id)


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = jobs.read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    predictions = (
        jobs.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert (
        len(predictions) > 200
        and np.mean([row.lang == row.lang_pred for row in predictions]) > 0.98
    )


def test_estimates_language_shares_and_ignores_single_foreign_word(spark, model):
    rng = random.Random(2)
    major_text = generate_text(rng, 700, "bb")
    minor_text = generate_text(rng, 300, "cc")
    mixed_pred, foreign_word_pred = predict_languages(
        spark,
        model,
        f"{minor_text} {major_text}",
        f"{major_text} {generate_text(rng, 1, 'aa')}",
    )
    expected_share = len(major_text) / (len(major_text) + len(minor_text))
    assert (mixed_pred.lang_pred, [entry.lang for entry in mixed_pred.lang_shares]) == (
        "bb",
        ["bb", "cc"],
    )
    assert mixed_pred.score == pytest.approx(expected_share, abs=0.02)
    assert foreign_word_pred.lang_shares == [("bb", 1.0)]


def test_long_text_is_not_truncated_and_unknown_script_scores_low(spark, model):
    rng = random.Random(3)
    long_pred, unknown_pred = predict_languages(
        spark,
        model,
        f"{generate_text(rng, 9000)} {generate_text(rng, 20_000, 'cc')}",
        "漢字だけの文章です" * 30,
    )
    assert long_pred.lang_pred == "cc"
    assert unknown_pred.lang_pred in SYLLABLES and unknown_pred.score < 0.1


def test_em_finds_maximum_likelihood_mixture():
    likelihoods = np.random.default_rng(0).random((200, 2)) ** 3 * [1.2, 1]
    max_log_likelihood = max(
        np.log(likelihoods @ [share, 1 - share]).sum()
        for share in np.linspace(0, 1, 1001)
    )
    assert fit_mixture_weights(likelihoods)[1] == pytest.approx(
        max_log_likelihood, abs=1e-3
    )


@pytest.mark.parametrize("seed", range(30))
def test_language_selection_matches_brute_force(seed):
    rng, penalty = np.random.default_rng(seed), 15
    true_languages = rng.choice(5, size=60, p=rng.dirichlet([0.4] * 5))
    scores = rng.standard_normal((60, 5)) + 6 * np.eye(5)[true_languages]

    def compute_penalized_log_likelihood(languages):
        shares = np.full(len(languages), 1 / len(languages))
        likelihoods = np.exp(scores[:, languages])
        for _ in range(200):
            shares *= (likelihoods.T / (likelihoods @ shares)).mean(axis=1)
        return np.log(likelihoods @ shares).sum() - penalty * len(languages)

    subsets = [
        list(subset)
        for size in range(1, 6)
        for subset in itertools.combinations(range(5), size)
    ]
    assert sorted(
        select_languages(scores, scores.sum(axis=0).argmax(), penalty)[0]
    ) == max(subsets, key=compute_penalized_log_likelihood)


def test_breaks_language_ties_alphabetically(spark):
    tied_model = train_language_model(
        documents(spark, [(1, "kalo mitu", "zz"), (2, "kalo mitu", "mm")])
    )
    [prediction] = predict_languages(spark, tied_model, "kalo mitu")
    assert (prediction.lang_pred, prediction.score) == ("mm", pytest.approx(0.5))


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    predictions = identify_languages(
        documents(spark, make_edge_case_rows(), "score", "result", "_0"), model
    ).collect()
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 and row.result == "other" for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        9000,
        9001,
        9002,
        9003,
    }
    assert all(
        row.lang_pred == row.lang
        for row in predictions
        if row.lang and row.lang_pred != "und"
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), empty_model).count() == 0
    assert [
        (row.lang_pred, row.score)
        for row in predict_languages(spark, empty_model, "kalo")
    ] == [("und", 0.0)]


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="languages"):
        train_language_model(
            documents(spark, [(i, "ka", str(i)) for i in range(4)]), max_languages=3
        )
