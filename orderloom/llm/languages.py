"""Language identification with support for multilingual documents.

Text is split into short spans, each assumed to be monolingual and scored by its character n-grams.
Expectation-maximisation estimates the mixture weight of each language, and a language is selected only if it
improves the likelihood by more than a penalty (based on Lui, Lau and Baldwin, "Automatic detection and language
identification of multilingual documents", 2014).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.texts import iter_batch_rows, to_utf8_bytes, map_rows_in_arrow

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPAN_CHARS = 20
_BLOCK_CHARS = 1000 * _SPAN_CHARS
_MAX_BUFFERED_LANGUAGES = 32
_SMOOTHING = 0.01
_MAX_EM_STEPS = 100
_EM_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of n-gram buckets, with one column per language and a final column for unknown languages."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    log_priors: np.ndarray


def train_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Train a character n-gram model on documents with a non-null ``lang``.

    Feature hashing keeps the model at 0.5 MB per language regardless of corpus size. Raises ``ValueError`` if there
    are more than ``max_languages`` languages. Texts without letters are ignored, and rows are not deduplicated. If no
    labelled text contains letters, the model has no languages.
    """
    labelled = docs.select("lang", to_utf8_bytes().alias("text")).filter(
        F.col("lang").isNotNull()
    )
    if (
        labelled.select("lang").distinct().limit(max_languages + 1).count()
        > max_languages
    ):
        raise ValueError(f"The documents have more than {max_languages} languages.")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket int, occurrences long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )

    languages = tuple(sorted(totals["lang"].unique().to_pylist()))
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((_NUM_BUCKETS, len(languages)), np.float32)
    counts[totals["bucket"].to_numpy(), language_indices] = totals[
        "occurrences"
    ].to_numpy()
    language_totals = counts.sum(axis=0, dtype=np.float64)
    frequencies = counts / language_totals.astype(np.float32)
    # Smooth all languages towards the same background distribution so that unseen n-grams favour none of them.
    uniform = np.full((_NUM_BUCKETS, 1), 1 / _NUM_BUCKETS, np.float32)
    background = (frequencies.sum(axis=1, keepdims=True) + uniform) / (
        len(languages) + 1
    )
    probabilities = np.hstack(
        [(1 - _SMOOTHING) * frequencies + _SMOOTHING * background, uniform]
    )
    priors = np.append(language_totals / max(language_totals.sum(), 1), _SMOOTHING)
    return LanguageModel(languages, np.log(probabilities), np.log(priors))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 4.0
) -> DataFrame:
    """Add each document's primary language (``lang_pred``), its ``score`` and language proportions (``lang_shares``).

    Each additional language must improve the log-likelihood by ``penalty * log(spans + 1)``. The score is the primary
    language's proportion for multilingual text, and its posterior probability otherwise. Text that matches no trained
    language is attributed to ``und`` and lowers the score. Ties are broken alphabetically.

    Null text, text without letters, or a model with no languages yields ``und`` with score 0 and no shares.
    Rows are scored independently on their full text, including duplicates. Existing columns with the output names
    are overwritten. Empty input returns an empty DataFrame.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    labels = (*model.languages, UNDETERMINED)
    log_priors = model.log_priors

    def predict(text: bytes) -> tuple:
        block_scores = [
            _score_spans(buckets, broadcast_log_probs.value)
            for buckets in _hash_ngrams(text)
        ]
        if not block_scores or len(labels) == 1:
            return UNDETERMINED, 0.0, []
        scores = np.concatenate(block_scores)
        log_joint = scores.sum(axis=0) + log_priors
        selected, shares = select_languages(
            scores, int(log_joint.argmax()), penalty * math.log(len(scores) + 1)
        )
        weights = (
            np.exp(log_joint - log_joint.max())
            if len(selected) == 1
            else np.bincount(selected, shares, len(labels))
        )
        primary = int((log_joint if len(selected) == 1 else weights)[:-1].argmax())
        lang_shares = sorted(
            zip((labels[index] for index in selected), shares.tolist()),
            key=lambda pair: -pair[1],
        )
        return labels[primary], float(weights[primary] / weights.sum()), lang_shares

    schema = "lang_pred string, score double, lang_shares array<struct<lang: string, share: double>>"
    return map_rows_in_arrow(docs, predict, schema, to_utf8_bytes())


def select_languages(
    scores: np.ndarray, top_language: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the languages and mixture weights with the highest penalised likelihood, given per-span log-likelihoods.

    The candidates are ``top_language`` alone and the top-k languages of a mixture fitted over all languages.
    """
    relative_scores = scores - scores.max(axis=1, keepdims=True)
    best_score = relative_scores[:, top_language].sum()
    selected = np.array([top_language])
    weights = np.ones(1)
    # The relative log-likelihood has an upper bound of 0, where every span is assigned its most likely language.
    if best_score >= -penalty:
        return selected, weights
    likelihoods = np.maximum(np.exp(relative_scores), np.finfo(float).tiny)
    ranking = np.argsort(-fit_mixture_weights(likelihoods)[0], kind="stable")
    for k in range(2, len(ranking) + 1):
        total_penalty = penalty * (k - 1)
        if best_score >= -total_penalty:
            break
        fitted_weights, log_likelihood = fit_mixture_weights(
            likelihoods[:, ranking[:k]]
        )
        if log_likelihood - total_penalty > best_score:
            best_score = log_likelihood - total_penalty
            selected = ranking[:k]
            weights = fitted_weights
    return selected, weights


def fit_mixture_weights(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Run EM on a span-by-language likelihood matrix and return the mixture weights and log-likelihood."""
    num_spans, num_languages = likelihoods.shape
    weights = np.full(num_languages, 1 / num_languages)
    for _ in range(_MAX_EM_STEPS):
        responsibilities = likelihoods * weights / (likelihoods @ weights)[:, None]
        previous_weights = weights
        weights = responsibilities.sum(axis=0) / num_spans
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    return weights, float(np.log(likelihoods @ weights).sum())


def _hash_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield a matrix of hash buckets for each text block, with a row per n-gram length and a column per character.

    Text is lowercased, and each run of non-letters is collapsed to a single space.
    """
    codepoints = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), np.uint32
    )
    is_letter = np.strings.isalpha(codepoints.view("U1"))
    if not is_letter.any():
        return
    keep_mask = is_letter | np.concatenate(([True], is_letter[:-1]))
    codepoints = np.where(is_letter, codepoints, np.uint32(ord(" ")))[keep_mask]
    length = len(codepoints) - 1
    codepoints = np.concatenate((codepoints, np.zeros(_MAX_NGRAM_LENGTH, np.uint32)))
    for start in range(0, length, _BLOCK_CHARS):
        stop = min(start + _BLOCK_CHARS, length)
        hashes = np.empty((_MAX_NGRAM_LENGTH, stop - start), np.uint32)
        prefix_hash = np.uint32(0)
        for offset in range(_MAX_NGRAM_LENGTH):
            prefix_hash = np.multiply(
                prefix_hash ^ codepoints[start + offset : stop + offset],
                _HASH_MULTIPLIER,
                out=hashes[offset],
            )
        yield hashes >> np.uint32(32 - _BUCKET_BITS)


def _score_spans(buckets: np.ndarray, log_probabilities: np.ndarray) -> np.ndarray:
    """Compute a block's per-span log-likelihoods, averaged over n-gram lengths as they cover the same characters."""
    char_scores = log_probabilities.take(buckets, axis=0).sum(axis=0)
    span_scores = np.add.reduceat(
        char_scores, np.arange(0, len(char_scores), _SPAN_CHARS)
    )
    return span_scores.astype(np.float64) / _MAX_NGRAM_LENGTH


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's n-gram counts by language before the shuffle."""
    buffered_counts: dict[str, np.ndarray] = {}

    def flush(language: str) -> pa.RecordBatch:
        counts = buffered_counts.pop(language)
        buckets = np.flatnonzero(counts).astype(np.int32)
        columns = {
            "lang": pa.repeat(language, len(buckets)),
            "bucket": buckets,
            "occurrences": counts[buckets],
        }
        return pa.record_batch(columns)

    for batch in batches:
        for language, text in iter_batch_rows(batch.sort_by("lang")):
            if language not in buffered_counts:
                if len(buffered_counts) == _MAX_BUFFERED_LANGUAGES:
                    yield flush(next(iter(buffered_counts)))
                buffered_counts[language] = np.zeros(_NUM_BUCKETS, np.int64)
            for buckets in _hash_ngrams(text):
                np.add.at(buffered_counts[language], buckets.ravel(), 1)
    yield from map(flush, list(buffered_counts))
