"""A toxicity classifier that uses counterfactual logit pairing to reduce bias against identity terms.

Abuse often targets groups, so a naive classifier learns that identity terms are toxic. Each labelled text containing
such a term is paired with a copy that substitutes another, and the squared difference of their logits is added to
the loss (Garg et al., "Counterfactual fairness in text classification through robustness", 2019).
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.texts import iter_batch_rows, to_utf8_bytes, map_rows_in_arrow
from orderloom.sources.scratch import materialize_counted, working_space

# Neutral identity terms. Terms in the same tuple are grammatically interchangeable.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "straight",
        "transgender",
        "heterosexual",
        "homosexual",
    ),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "european",
        "mexican",
        "chinese",
        "indian",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly"),
)

_LETTERS = re.compile(r"[^\W\d_]+")
_STEM_LENGTHS = (4, 5, 6, 7)
_LENGTH, _INTERCEPT = "<length>", "<intercept>"
_TYPICAL_WORDS = 100
_REMEMBERED_WORDS = 1 << 16
_MIN_RATIO = 1.5
_MAX_SWEEPS = 1000
_TOLERANCE = 1e-2
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression weights for words, stems such as ``idio-``, text length and the intercept."""

    weights: Mapping[str, float]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    counterfactual_weight: float = 10.0,
    l1_penalty: float = 0.3,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on up to ``max_examples`` documents with a ``toxic`` label of 0 or 1, sampled by id hash.

    Spark selects all words and stems associated with toxicity, with no cap on vocabulary size, and encodes the
    examples and their counterfactuals. Only the sample's sparse feature matrix is collected to the driver, where
    ``l1_penalty`` prunes the features further.

    Rows with a null id or label are ignored. An id with conflicting labels is treated as toxic, and texts are
    deduplicated by id. If there are no examples, all weights are 0.
    """
    valid_labels = labels.select("doc_id", "toxic").filter(
        F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    swaps = {
        term: tuple(other for other in group if other != term)
        for group in identity_terms
        for term in group
    }
    with working_space(docs.sparkSession) as materializer:
        sample = materializer(
            doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
        texts = docs.select("doc_id", to_utf8_bytes().alias("text")).join(
            F.broadcast(sample), "doc_id"
        )
        deduplicated = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        examples, example_count = materialize_counted(deduplicated, materializer)
        if not example_count:
            return ToxicityModel({})
        features = [_INTERCEPT, _LENGTH, *_select_features(examples, example_count)]
        columns = {feature: column for column, feature in enumerate(features)}
        sparse_vector_type = "array<struct<column: int, value: float>>"
        encode = partial(_encode_features, _Vocabulary(features), columns, swaps)
        encoded = map_rows_in_arrow(
            examples,
            encode,
            f"values {sparse_vector_type}, changes {sparse_vector_type}",
            F.col("text"),
        )
        matrix = encoded.drop("text").toArrow().sort_by("doc_id")
    weights = _fit_coordinate_descent(
        matrix, len(features), counterfactual_weight, l1_penalty
    )
    return ToxicityModel(
        {
            feature: weight
            for feature, weight in zip(features, weights.tolist())
            if weight
        }
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each text. Null is scored as an empty string.

    Each row, including duplicates, is scored independently on its full text. A model without weights scores 0.5.
    An existing ``score`` column is overwritten, and empty input returns an empty DataFrame.
    """
    weights = dict(model.weights)
    vocabulary = _Vocabulary(weights)

    def score_text(text: bytes) -> tuple[float]:
        values = vocabulary.values(_count_words(text))
        logit = sum(
            weights.get(feature, 0.0) * value for feature, value in values.items()
        )
        return (0.5 + math.tanh(logit / 2) / 2,)

    return map_rows_in_arrow(docs, score_text, "score double", to_utf8_bytes())


def _count_words(text: bytes) -> Counter[str]:
    return Counter(_LETTERS.findall(text.decode(errors="replace").lower()))


class _Vocabulary:
    """The model's word and stem features. Extraction cost is independent of vocabulary size."""

    def __init__(self, features: Iterable[str]):
        self._features = set(features)
        # Prefix filter to cheaply skip the many words that cannot match any feature.
        self._beginnings = {feature[: _STEM_LENGTHS[0]] for feature in self._features}
        self._remembered: dict[str, tuple[str, ...]] = {}

    def values(self, word_counts: Counter[str]) -> dict[str, float]:
        """Compute a text's feature values from its word counts."""
        feature_counts: Counter[str] = Counter()
        prefix_length = _STEM_LENGTHS[0]
        prefixes = self._beginnings
        for word in [word for word in word_counts if word[:prefix_length] in prefixes]:
            for feature in self._features_of(word):
                feature_counts[feature] += word_counts[word]
        # Apply the length correction only to long texts, which match more features by chance.
        length = math.log(max(word_counts.total() / _TYPICAL_WORDS, 1))
        return {
            _INTERCEPT: 1.0,
            _LENGTH: length,
            **{
                feature: 1 + math.log(count)
                for feature, count in feature_counts.items()
            },
        }

    def _features_of(self, word: str) -> tuple[str, ...]:
        if word not in self._remembered:
            if len(self._remembered) >= _REMEMBERED_WORDS:
                self._remembered.clear()
            stems = [
                f"{word[:length]}-" for length in _STEM_LENGTHS if length <= len(word)
            ]
            self._remembered[word] = tuple(
                filter(self._features.__contains__, (word, *stems))
            )
        return self._remembered[word]


def _select_features(examples: DataFrame, example_count: int) -> list[str]:
    """Return the features that are significantly more frequent in toxic texts, strongest evidence first.

    Uses the lower confidence bound of the document frequency ratio. Spurious features contribute little individually,
    but a very long text contains them all.
    """
    toxic_count = examples.agg(F.sum("toxic")).first()[0]
    feature_counts = examples.select("toxic", "text").mapInArrow(
        _count_features, "feature string, label int, texts long"
    )
    toxic_freq, clean_freq = (
        F.sum(F.when(F.col("label") == label, F.col("texts")).otherwise(0))
        for label in (1, 0)
    )
    toxic_rate = (toxic_freq + 0.5) / (toxic_count + 1)
    clean_rate = (clean_freq + 0.5) / (example_count - toxic_count + 1)
    lower_bound = F.log(toxic_rate / clean_rate) - 2 * F.sqrt(
        1 / (toxic_freq + 0.5) + 1 / (clean_freq + 0.5)
    )
    evidence = (lower_bound - math.log(_MIN_RATIO)) * F.sqrt(toxic_freq)
    scored = feature_counts.groupBy("feature").agg(
        toxic_freq.alias("toxic"), evidence.alias("evidence")
    )
    selected = scored.filter((F.col("toxic") > 1) & (F.col("evidence") > 0)).orderBy(
        F.desc("evidence"), "feature"
    )
    return [row.feature for row in selected.select("feature").collect()]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts_by_label: tuple[Counter[str], ...] = (Counter(), Counter())
        for label, text in iter_batch_rows(batch):
            word_counts = _count_words(text)
            counts_by_label[label].update(word_counts.keys())
            counts_by_label[label].update(
                {
                    f"{word[:n]}-"
                    for n in _STEM_LENGTHS
                    for word in word_counts
                    if n <= len(word)
                }
            )
        for label, doc_freqs in enumerate(counts_by_label):
            columns = pa.array(doc_freqs, pa.string()), pa.repeat(
                pa.scalar(label, pa.int32()), len(doc_freqs)
            )
            yield pa.record_batch(
                [*columns, pa.array(doc_freqs.values(), pa.int64())],
                ["feature", "label", "texts"],
            )


def _encode_features(
    vocabulary: _Vocabulary,
    columns: Mapping[str, int],
    swaps: Mapping[str, Sequence[str]],
    text: bytes,
) -> tuple[list, list]:
    """Return a text's sparse feature vector and its difference from a counterfactual with identity terms swapped."""
    word_counts = _count_words(text)
    values = vocabulary.values(word_counts)
    deltas: dict[str, float] = {}
    if matched_terms := word_counts.keys() & swaps.keys():
        swapped_counts = Counter(
            {
                word: count
                for word, count in word_counts.items()
                if word not in matched_terms
            }
        )
        for term in matched_terms:
            swapped_counts[swaps[term][crc32(text) % len(swaps[term])]] += word_counts[
                term
            ]
        swapped_values = vocabulary.values(swapped_counts)
        deltas = {
            feature: values.get(feature, 0.0) - swapped_values.get(feature, 0.0)
            for feature in values | swapped_values
        }
    return tuple(
        [(columns[feature], value) for feature, value in vector.items() if value]
        for vector in (values, deltas)
    )


def _to_sparse_columns(
    entries: pa.ChunkedArray, num_features: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Convert a row-major sparse matrix to one (row indices, values) pair per column."""
    entries = entries.combine_chunks()
    columns, values = (field.to_numpy() for field in entries.flatten().flatten())
    order = np.argsort(columns, kind="stable")
    split_points = np.searchsorted(columns[order], np.arange(1, num_features))
    rows = pc.list_parent_indices(entries).to_numpy()
    return list(
        zip(
            np.split(rows[order], split_points),
            np.split(values[order].astype(float), split_points),
        )
    )


def _fit_coordinate_descent(
    matrix: pa.Table, num_features: int, counterfactual_weight: float, l1_penalty: float
) -> np.ndarray:
    """Run coordinate descent on log loss + L1 + L2 + ``counterfactual_weight`` / 2 * (logit - swapped logit) ** 2.

    Word and stem weights are constrained to be non-negative so that benign words cannot offset abusive ones.
    """
    labels = matrix["toxic"].to_numpy()
    columns = list(
        zip(
            _to_sparse_columns(matrix["values"], num_features),
            _to_sparse_columns(matrix["changes"], num_features),
        )
    )
    weights = np.zeros(num_features)
    logits = np.zeros(len(labels))
    logit_gaps = np.zeros(len(labels))
    active_set = range(num_features)
    for _ in range(_MAX_SWEEPS):
        previous_weights = weights.copy()
        for column in active_set:
            ((rows, values), (delta_rows, deltas)), is_lexical = (
                columns[column],
                column > 1,
            )
            scores = 0.5 + np.tanh(logits[rows] / 2) / 2
            gradient = (
                values @ (scores - labels[rows])
                + counterfactual_weight * deltas @ logit_gaps[delta_rows]
            )
            gradient += _L2_PENALTY * weights[column] + l1_penalty * is_lexical
            curvature = (
                values**2 @ (scores * (1 - scores))
                + counterfactual_weight * deltas @ deltas
                + _L2_PENALTY
            )
            step = max(
                min(-gradient / curvature, 0.5),
                -0.5,
                -weights[column] if is_lexical else -math.inf,
            )
            weights[column] += step
            logits[rows] += step * values
            logit_gaps[delta_rows] += step * deltas
        has_converged = np.abs(weights - previous_weights).max() < _TOLERANCE
        if has_converged and len(active_set) == num_features:
            break
        # Most weights stay at 0, so revisit them only after the active set has converged.
        active_set = range(num_features) if has_converged else np.flatnonzero(weights)
    return weights
