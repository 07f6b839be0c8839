"""Document quality filters with cutoffs calibrated to bound the false rejection rate.

All cutoffs are tightened together along a grid of threshold steps (the ``rung`` column), fixed before any labels are
seen. In each stratum, a step is certified if its false rejections on a labelled holdout pass an exact binomial test.
Steps are nested, so fixed-sequence testing needs no correction; Bonferroni correction is applied across strata
(Angelopoulos et al., "Learn then test", 2021).
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.texts import temp_column_name, to_utf8_bytes, map_rows_in_arrow
from orderloom.operators.joins import lookup
from orderloom.sources.scratch import materialize

NUM_THRESHOLD_STEPS = 100
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRule:
    """An upper bound on the ratio of two signals, with cutoffs ranging from ``strictest`` to ``loosest``."""

    name: str
    part: str
    whole: str
    strictest: float
    loosest: float

    def rung(self) -> Column:
        """Return the strictest threshold step at which a document passes this rule."""
        ratio = F.coalesce(F.try_divide(self.part, self.whole), F.lit(0.0))
        return F.ceil(
            NUM_THRESHOLD_STEPS
            * (ratio - self.strictest)
            / (self.loosest - self.strictest)
        )

    def cutoff(self, step: Column) -> Column:
        return (
            self.strictest
            + step * (self.loosest - self.strictest) / NUM_THRESHOLD_STEPS
        )


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "word_chars", 0.0, 0.25),
    QualityRule("capitals", "n_capitals", "word_chars", 0.15, 1.0),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.3, 1.0),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.3, 1.0),
    QualityRule("word_length", "word_chars", "n_words", 10.0, 30.0),
)


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the quality signal columns and ``base_failed`` (under 50 words, or over half of them in repeated trigrams).

    ``word_chars`` counts code points. Blank lines are ignored, and a line is a duplicate if it equals an earlier one.
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once. All counts are 0 for null text.
    Text is never truncated. Existing columns with the output names are overwritten.
    Empty input returns an empty DataFrame.
    """
    signals = map_rows_in_arrow(
        docs,
        _count_signals,
        ", ".join(f"{name} long" for name in _SIGNAL_COLUMNS),
        to_utf8_bytes(),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return signals.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    alpha: float = 0.05,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Return, per stratum, the certified step (``rung``) with the fewest holdout errors and each rule's cutoff.

    With probability ``1 - alpha``, no stratum's cutoffs reject more than ``max_false_rejection`` of its good
    documents that pass the base rule, assuming the holdout is a random sample of them. ``rung`` is null for a stratum
    with too few labels to certify any step. Ties go to the middle of the tied steps.

    The holdout consists of rows with a ``quality`` label of 0 or 1, deduplicated by id using the worst-scoring text
    and the highest label. Null is treated as its own stratum.
    """
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    passing_by_doc = signals.where(~F.col("base_failed")).groupBy(
        "doc_id", _stratum_key(stratum_col).alias("stratum")
    )
    holdout = passing_by_doc.agg(
        F.max(_strictest_passing_step(rules)).alias("rung")
    ).join(valid_labels, "doc_id")
    histogram = materialize(
        holdout.groupBy("stratum", "rung", "quality").agg(
            F.count("*").alias("documents")
        )
    )
    num_strata = max(histogram.select("stratum").distinct().count(), 1)

    schema = f"stratum {histogram.schema['stratum'].dataType.simpleString()}, rung int, good long, rejected_good long"
    selected_steps = histogram.groupBy("stratum").applyInPandas(
        _make_threshold_selector(max_false_rejection, alpha / num_strata), schema
    )
    cutoffs = F.struct(*(rule.cutoff(F.col("rung")).alias(rule.name) for rule in rules))
    return materialize(selected_steps.withColumn("cutoffs", cutoffs))


def apply_cutoffs(
    signals: DataFrame,
    cutoffs: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. Only the base rule applies to strata with no certified threshold step.

    Every row is evaluated, including duplicates. A document exactly at a cutoff passes.
    Existing columns with the output names are overwritten. Empty input returns an empty DataFrame.
    """
    join_key = temp_column_name("stratum")
    step_col = temp_column_name("rung")
    stratum_steps = cutoffs.select("stratum", "rung").toDF(join_key, step_col)
    joined = lookup(
        signals.withColumn(join_key, _stratum_key(stratum_col)),
        stratum_steps,
        join_key,
        step_col,
    )
    failed_rules = F.array_compact(
        F.array(*(F.when(rule.rung() > F.col(step_col), rule.name) for rule in rules))
    )
    result_cols = {
        "failed_rules": failed_rules,
        "kept": ~F.col("base_failed") & (F.size(failed_rules) == 0),
    }
    return joined.withColumns(result_cols).drop(join_key, step_col)


def compute_max_rejections(num_good: int, max_rate: float, alpha: float) -> int:
    """Return the most rejections out of ``num_good`` that still rule out a true rate above ``max_rate``.

    Uses an exact binomial test at significance level ``alpha``. Returns -1 if no count passes.
    """
    mean = num_good * max_rate
    # Terms more than 40 standard deviations below the mean underflow a double.
    min_count = max(0, math.floor(mean - 40 * math.sqrt(mean)))
    counts = np.arange(min_count, min(math.ceil(mean), num_good))
    log_binom_coeff = (
        math.lgamma(num_good + 1)
        - math.lgamma(min_count + 1)
        - math.lgamma(num_good - min_count + 1)
    )
    first_log_pmf = (
        log_binom_coeff
        + min_count * math.log(max_rate)
        + (num_good - min_count) * math.log1p(-max_rate)
    )
    log_pmf_ratios = np.log(
        (num_good - counts) / (counts + 1) * max_rate / (1 - max_rate)
    )
    p_values = np.cumsum(
        np.exp(first_log_pmf + np.concatenate(([0.0], np.cumsum(log_pmf_ratios))))
    )
    return min_count + int(np.searchsorted(p_values, alpha, side="right")) - 1


def _make_threshold_selector(
    max_rate: float, alpha: float
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def select_threshold(histogram: pd.DataFrame) -> pd.DataFrame:
        doc_counts = np.zeros((2, NUM_THRESHOLD_STEPS + 2), np.int64)
        doc_counts[histogram["quality"].astype(int), histogram["rung"]] = histogram[
            "documents"
        ]
        accepted_bad, accepted_good = doc_counts.cumsum(axis=1)
        num_good = int(accepted_good[-1])
        rejected_good = num_good - accepted_good
        certified_steps = np.flatnonzero(
            rejected_good[:-1] <= compute_max_rejections(num_good, max_rate, alpha)
        )
        errors = (rejected_good + accepted_bad)[certified_steps]
        best_steps = certified_steps[
            errors == errors.min(initial=np.iinfo(np.int64).max)
        ]
        step = int(best_steps[len(best_steps) // 2]) if len(best_steps) else None
        row = (
            histogram["stratum"].iloc[0],
            step,
            num_good,
            0 if step is None else rejected_good[step],
        )
        return pd.DataFrame([row], columns=["stratum", "rung", "good", "rejected_good"])

    return select_threshold


def _stratum_key(stratum_col: str) -> Column:
    """Serialize the stratum as JSON to get a non-null join key."""
    return F.to_json(F.struct(F.col(stratum_col)))


def _strictest_passing_step(rules: Sequence[QualityRule]) -> Column:
    """Return the strictest step at which a document passes all rules, or ``NUM_THRESHOLD_STEPS + 1`` if none exists."""
    return F.least(
        F.greatest(F.lit(0), *(rule.rung() for rule in rules)),
        F.lit(NUM_THRESHOLD_STEPS + 1),
    )


def _count_signals(text: bytes) -> tuple[int, ...]:
    words = text.split()
    word_bytes = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = (
        [start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1]
        if len(trigram_counts) < len(trigrams)
        else []
    )
    return (
        len(words),
        len(word_bytes.translate(None, _CONTINUATION_BYTES)),
        len(word_bytes) - len(word_bytes.translate(None, _SYMBOLS)),
        len(word_bytes) - len(word_bytes.translate(None, _CAPITALS)),
        len(lines),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )
