"""Substring deduplication: remove long passages that occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues such that any two positions, shifted by some common offset less than the period,
both land in the set. Hashing short anchors at only those positions (about a fifth of the total) therefore finds every
full window that two documents share. Shared anchors are then extended to their surrounding windows, which are grouped
by hash. Documents are never compared pairwise, so the cost per occurrence is the same whether a passage appears in two
documents or in a third of the corpus.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from orderloom.llm.texts import (
    Words,
    row_key,
    temp_column_name,
    to_utf8_bytes,
    map_rows_in_arrow,
)
from orderloom.sources.scratch import Materializer, materialize, working_space

# Perfect difference sets keyed by period: every residue is the difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# Salt only this many of the most frequent hashes, to bound the size of the broadcast table.
# Any other hash accounts for at most 1 / _MAX_SALTED_HASHES of all rows.
_MAX_SALTED_HASHES = 200_000

_IS_SPACE = np.array([bytes([code]).isspace() for code in range(256)])
_WINDOW_DIGEST = np.dtype([("digest", "<i8"), ("check", "<i4"), ("unused", "<i4")])


@dataclass(frozen=True)
class Anchoring:
    """Anchor positions and length for a given window size in words."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window_size: int) -> "Anchoring":
        """Choose the sparsest cover whose anchors span at least a third of the window, so chance matches are rare."""
        if window_size < 1:
            raise ValueError("A window has at least one word.")
        return cls(
            window_size,
            max(
                period
                for period in DIFFERENCE_COVERS
                if period <= max(1, window_size * 2 // 3)
            ),
        )

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def positions(self, word_count: int) -> np.ndarray:
        """Return the starting word offset of each anchor. A text shorter than one window has no anchors."""
        if word_count < self.window:
            return np.zeros(0, np.int64)
        positions = np.add.outer(
            np.arange(0, word_count, self.period), DIFFERENCE_COVERS[self.period]
        ).ravel()
        return positions[positions + self.anchor_words <= word_count]

    def hash_anchors(self, text: bytes) -> tuple[np.ndarray]:
        words = Words(text)
        anchors = words.runs(self.positions(words.count), self.anchor_words)
        return (np.fromiter(map(xxh3_64_intdigest, anchors), np.uint64).view(np.int64),)

    def extend(
        self, text: bytes, anchor_indices: list[int]
    ) -> tuple[list[tuple[int, bytes]]]:
        """Return the word offset and text of each span covered by the windows around the given anchors."""
        words = Words(text)
        positions = self.positions(words.count)
        anchors = positions[
            sorted(index for index in anchor_indices if index < len(positions))
        ]
        starts, ends = _merge_intervals(
            np.maximum(anchors - self.period + 1, 0),
            np.minimum(anchors + self.window, words.count),
        )
        return (list(zip(starts.tolist(), words.runs(starts, ends - starts))),)

    def hash_windows(self, span_text: bytes) -> tuple[np.ndarray, np.ndarray]:
        words = Words(span_text)
        windows = words.runs(np.arange(words.count - self.window + 1), self.window)
        digests = np.frombuffer(b"".join(map(xxh3_128_digest, windows)), _WINDOW_DIGEST)
        return digests["digest"].copy(), digests["check"].copy()

    def cut(self, text: bytes, window_starts: list[int] | None) -> tuple:
        """Remove windows at the given word offsets. Return the text (None if unchanged), word counts and removed spans."""
        if not window_starts:
            return None, len(text.split()), 0, []
        is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
        byte_offsets = np.append(
            np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text)
        )
        sorted_starts = np.sort(window_starts)
        starts, ends = _merge_intervals(sorted_starts, sorted_starts + self.window)
        retained_slices = map(
            slice,
            [0, *byte_offsets[ends].tolist()],
            [*byte_offsets[starts].tolist(), len(text)],
        )
        removed_spans = list(zip(starts.tolist(), ends.tolist()))
        return (
            b"".join(text[part] for part in retained_slices),
            len(byte_offsets) - 1,
            int((ends - starts).sum()),
            removed_spans,
        )


def remove_repeated_passages(
    docs: DataFrame, window_size: int = 50, part_size: int = 100_000
) -> DataFrame:
    """Remove from ``text`` each run of ``window_size`` words that also occurs in a document with a smaller ``doc_id``.

    Windows are matched against the original input by a 96-bit hash of their words. Whitespace outside removed spans
    is preserved. Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, whose ``end`` is exclusive.
    A passage with more than ``part_size`` occurrences is salted across tasks, which does not affect the result.

    Null and empty texts have no words and are unchanged. Repeats within a document are kept. Rows sharing an id are not
    deduplicated against each other and each get their own result. Rows with a null id are excluded from matching.
    Texts are searched without truncation. Output columns overwrite same-named inputs. Empty input produces empty output.
    """
    anchoring = Anchoring.for_window(window_size)
    texts = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    key_col = temp_column_name("key")
    starts_col = temp_column_name("starts")
    cleaned_col = temp_column_name("shortened")
    with working_space(docs.sparkSession) as store:
        candidate_spans = store(
            _extract_candidate_spans(texts, anchoring, part_size, store)
        )
        repeated_windows = materialize(
            _find_repeated_windows(candidate_spans, anchoring, part_size, store)
        ).toDF(key_col, starts_col)

    docs_with_starts = docs.withColumn(key_col, row_key()).join(
        repeated_windows, key_col, "left"
    )
    schema = f"{cleaned_col} binary, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
    cleaned_docs = map_rows_in_arrow(
        docs_with_starts, anchoring.cut, schema, to_utf8_bytes(), F.col(starts_col)
    )
    return cleaned_docs.withColumn(
        "text", F.coalesce(F.col(cleaned_col).cast("string"), "text")
    ).drop(key_col, starts_col, cleaned_col)


def filter_cross_document_keys(
    df: DataFrame, keys: list[str], part_size: int, store: Materializer
) -> DataFrame:
    """Keep rows whose key occurs under more than one ``doc_id``, adding the smallest such id as ``first_doc``.

    The aggregation that finds shared keys also counts their rows. To avoid join skew, hot keys are salted into groups
    of about ``part_size`` rows, and the lookup side is replicated once per salt value.
    """
    key_stats = df.groupBy(*keys).agg(
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
        F.count("*").alias("size"),
    )
    num_salts = F.ceil(F.col("size") / part_size).alias("parts")
    shared_keys = store(
        key_stats.filter(F.col("first_doc") < F.col("last_doc")).select(
            *keys, "first_doc", num_salts
        )
    )
    hot_keys = (
        shared_keys.filter(F.col("parts") > 1)
        .orderBy(F.desc("parts"), *keys)
        .limit(_MAX_SALTED_HASHES)
    )
    salt_counts = store(hot_keys.drop("first_doc"))

    def with_salt_count(side: DataFrame) -> DataFrame:
        return side.join(F.broadcast(salt_counts), keys, "left").fillna({"parts": 1})

    salted_rows = with_salt_count(df).withColumn(
        "part", F.pmod(F.xxhash64(*df.columns), "parts")
    )
    replicated_keys = with_salt_count(shared_keys.drop("parts")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    return (
        salted_rows.drop("parts")
        .join(replicated_keys.drop("parts"), [*keys, "part"])
        .drop("part")
    )


def _extract_candidate_spans(
    texts: DataFrame, anchoring: Anchoring, part_size: int, store: Materializer
) -> DataFrame:
    with working_space(texts.sparkSession) as temp_store:
        hashed = temp_store(
            map_rows_in_arrow(
                texts, anchoring.hash_anchors, "anchors array<long>", to_utf8_bytes()
            ).drop("text")
        )
        anchors = hashed.select(
            "doc_id", F.posexplode("anchors").alias("number", "anchor")
        )
        shared_anchors = filter_cross_document_keys(
            anchors, ["anchor"], part_size, temp_store
        )
        anchors_by_doc = store(
            shared_anchors.groupBy("doc_id").agg(
                F.collect_set("number").alias("shared")
            )
        )
    schema = "stretches array<struct<first: int, words: binary>>"
    docs_with_spans = map_rows_in_arrow(
        texts.join(anchors_by_doc, "doc_id"),
        anchoring.extend,
        schema,
        to_utf8_bytes(),
        F.col("shared"),
    )
    return docs_with_spans.select(row_key().alias("key"), F.inline("stretches")).select(
        "key.*", "first", "words"
    )


def _find_repeated_windows(
    spans: DataFrame, anchoring: Anchoring, part_size: int, store: Materializer
) -> DataFrame:
    """Return, per row key, the starting word offsets of windows that also occur in an earlier document."""
    hashed = map_rows_in_arrow(
        spans,
        anchoring.hash_windows,
        "digest array<long>, check array<int>",
        F.col("words"),
    )
    windows = hashed.select(
        "doc_id",
        "text_hash",
        "first",
        F.posexplode(F.arrays_zip("digest", "check")).alias("number", "hash"),
    ).select(
        "doc_id",
        "text_hash",
        (F.col("first") + F.col("number")).alias("start"),
        "hash.*",
    )
    duplicates = filter_cross_document_keys(
        windows, ["digest", "check"], part_size, store
    ).filter("doc_id > first_doc")
    starts_by_key = duplicates.groupBy("doc_id", "text_hash").agg(
        F.collect_set("start").alias("starts")
    )
    return starts_by_key.select(F.struct("doc_id", "text_hash"), "starts")


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping intervals. Both ``starts`` and ``ends`` must be sorted in ascending order."""
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]
