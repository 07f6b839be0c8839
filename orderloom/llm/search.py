"""Ranked lexical search using BM25 in integer arithmetic, so scores are reproducible across runs and engines.

The index is partitioned by document into shards of bounded size, so frequent terms cause no skew. Within a shard, the
query terms' bitmaps give each document a bitmask of the terms it contains, which sets an upper bound on its score.
Documents are scored in descending order of that bound, stopping once no remaining document can enter the top k.
"""

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.texts import iter_batch_rows, to_utf8_bytes, map_rows_in_arrow
from orderloom.operators.frames import get_shuffle_partitions, union_by_name
from orderloom.operators.joins import lookup
from orderloom.operators.ordered import build_ordered_groups
from orderloom.sources.scratch import materialize, working_space

# Terms are runs of ASCII alphanumerics and non-ASCII bytes. This table lowercases A-Z and maps separators to spaces.
_TERM_BYTES = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()

# A shard has one posting list row per term: shard-local document indices (numbers) and term frequencies (counts).
# An extra metadata row with a null term stores all document ids, with the document lengths in counts.
_SHARD_SCHEMA = "shard long, term binary, documents int, occurrences long, numbers binary, counts binary, ids array<long>"
_RESULT_SCHEMA = "query long, doc_id long, score long"
_NUMBER, _COUNT = np.dtype("<u2"), np.dtype("<u4")
_TARGET_SHARD_BYTES = 12 << 20
_PARTITION_SHIFT = 32
_MASK_BITS = 64
_BITS_PER_STEP = 1 << 21


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index: materialized ``shards``, the number of non-empty ``documents``, and total ``length`` in terms."""

    shards: DataFrame
    documents: int
    length: int


class BM25Scorer(NamedTuple):
    """BM25 parameters for a corpus: ``saturation`` is k1 in tenths, and ``length_percent`` is b in hundredths."""

    documents: int
    length: int
    saturation: int
    length_percent: int

    def damping(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return each document's length norm: the term frequency, in thousandths, that scores half a term's weight."""
        factor = self.length_percent * self.documents
        # Use Python integers because the product can overflow 64 bits.
        relative_lengths = np.array(
            [factor * length // self.length for length in doc_lengths.tolist()],
            np.int64,
        )
        return self.saturation * (100 - self.length_percent + relative_lengths)


def build_index(docs: DataFrame, max_docs_per_shard: int = 8192) -> LexicalIndex:
    """Build a full-text inverted index in one pass, without a shuffle. The index persists until the application ends.

    Rows whose text is null or has no terms are skipped. All others are indexed, including duplicates and null ids.
    Other input columns are ignored. ``max_docs_per_shard`` does not affect search results.
    """
    if not 0 < max_docs_per_shard <= np.iinfo(_NUMBER).max:
        raise ValueError(
            f"A shard holds between 1 and {np.iinfo(_NUMBER).max} documents."
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << _PARTITION_SHIFT
        for shard_id, documents in enumerate(
            _iter_document_shards(batches, max_docs_per_shard), first_shard_id
        ):
            yield _build_shard_postings(shard_id, documents)

    shards = materialize(
        docs.select(
            F.col("doc_id").cast("long"), to_utf8_bytes().alias("text")
        ).mapInArrow(index_partition, _SHARD_SCHEMA)
    )
    num_docs, total_length = (
        shards.filter(F.isnull("term"))
        .agg(F.sum("documents"), F.sum("occurrences"))
        .first()
    )
    return LexicalIndex(shards, num_docs or 0, total_length or 0)


def search(
    index: LexicalIndex,
    queries: DataFrame,
    count: int = 10,
    saturation: int = 8,
    length_percent: int = 75,
    block_terms: int = 50_000,
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` of the top ``count`` hits for each query's full ``text``.

    A term in df of N documents has IDF ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``, weighted by its query count.
    A document with term frequency tf scores that weight times ``10**9 * tf // (1000 * tf + damping)``. The result is
    exact: pruning never skips a document that could qualify.

    Only positive scores are returned, so null, empty and unmatched queries produce no rows. Ties are broken by id,
    nulls last. Each row of ``queries`` is evaluated independently, even if its id is duplicated or null, and other
    columns are ignored. Queries run in blocks of about ``block_terms`` terms, which does not affect the result.
    """
    if count < 1 or block_terms < 1:
        raise ValueError(
            "A search returns at least one document and takes at least one term at a time."
        )
    spark = queries.sparkSession
    scorer = BM25Scorer(index.documents, index.length, saturation, length_percent)
    with working_space(spark) as store:
        schema = "terms array<struct<term: binary, repeats: long>>"
        tokenized = map_rows_in_arrow(
            queries.select("item_id", "text"), _count_terms, schema, to_utf8_bytes()
        )
        keyed_queries = store(
            tokenized.select(
                F.monotonically_increasing_id().alias("query"), "item_id", "terms"
            )
        )
        query_terms = keyed_queries.select("query", F.inline("terms"))
        vocabulary = store(query_terms.select("term").distinct())
        postings = store(index.shards.join(vocabulary, "term", "left_semi"))
        blocks = store(
            _assign_query_blocks(
                _weight_query_terms(query_terms, postings, index.documents), block_terms
            )
        )

        results = [spark.createDataFrame([], f"{_RESULT_SCHEMA}, rank int")]
        for [block_id] in blocks.select("block").distinct().collect():
            block_queries = blocks.filter(F.col("block") == block_id)
            # The broadcast is bounded by block_terms plus the terms of one extra query.
            broadcast_queries = spark.sparkContext.broadcast(
                block_queries.select("query", "terms").toArrow()
            )
            block_postings = postings.join(
                F.broadcast(block_queries.select(F.inline("terms"))),
                "term",
                "left_semi",
            )
            rows = block_postings.unionByName(index.shards.filter(F.isnull("term")))
            results.append(
                store(
                    _top_k_per_query(
                        _search_shards(rows, broadcast_queries, scorer, count), count
                    )
                )
            )
            broadcast_queries.destroy()
        return materialize(
            union_by_name(results)
            .join(keyed_queries, "query")
            .select("item_id", "rank", "doc_id", "score")
        )


class Shard:
    """The posting lists of one shard, with a document bitmap and the maximum unweighted score for each term."""

    def __init__(self, rows: pa.Table, scorer: BM25Scorer):
        [metadata] = rows.filter(rows["term"].is_null()).to_pylist()
        postings = rows.filter(rows["term"].is_valid())
        self.terms = postings["term"].combine_chunks()
        self.ids = pa.array(metadata["ids"], pa.int64())
        self._size = len(self.ids)
        self._damping = scorer.damping(np.frombuffer(metadata["counts"], _COUNT))
        self._counts = np.frombuffer(
            b"".join(postings["counts"].to_pylist()), _COUNT
        ).astype(np.int64)
        doc_indices = np.frombuffer(b"".join(postings["numbers"].to_pylist()), _NUMBER)
        term_ids = np.repeat(
            np.arange(len(self.terms)), postings["documents"].to_numpy()
        )
        self._places = term_ids * self._size + doc_indices
        self._bitmaps = np.zeros((len(self.terms), -(-self._size // 8)), np.uint8)
        np.add.at(
            self._bitmaps,
            (term_ids, doc_indices >> 3),
            (128 >> (doc_indices & 7)).astype(np.uint8),
        )
        self._highest = np.zeros(len(self.terms), np.int64)
        np.maximum.at(
            self._highest,
            term_ids,
            _saturate_term_frequencies(self._counts, self._damping[doc_indices]),
        )
        self.scored = 0

    def best(
        self, term_ids: np.ndarray, weights: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard-local indices and scores of the top ``count`` documents. Index order matches id order."""
        masks = self._masks(term_ids)
        docs_by_mask = np.lexsort(masks)
        masks = masks[:, docs_by_mask]
        group_starts = np.flatnonzero(
            np.append(True, (masks[:, 1:] != masks[:, :-1]).any(axis=0))
        )
        mask_bounds = _sum_by_mask(
            masks[:, group_starts], weights * self._highest[term_ids]
        )
        upper_bounds = np.repeat(mask_bounds, np.diff(group_starts, append=self._size))
        queue = np.argsort(-upper_bounds, kind="stable")

        doc_indices, scores = np.zeros((2, 0), np.int64)
        batch_size = 4 * count
        # Keep candidates whose upper bound equals the k-th score, since a smaller id would win the tie.
        while len(
            queue := queue[
                upper_bounds[queue] >= (scores[-1] if len(scores) == count else 1)
            ]
        ):
            batch = queue[:batch_size]
            queue = queue[batch_size:]
            doc_indices = np.append(doc_indices, docs_by_mask[batch])
            scores = np.append(
                scores,
                self._scores(docs_by_mask[batch], masks[:, batch], term_ids, weights),
            )
            top_k = np.lexsort((doc_indices, -scores))[
                : min(count, np.count_nonzero(scores))
            ]
            doc_indices = doc_indices[top_k]
            scores = scores[top_k]
            batch_size = min(2 * batch_size, _BITS_PER_STEP // len(term_ids) + 1)
        return doc_indices, scores

    def _masks(self, term_ids: np.ndarray) -> np.ndarray:
        """Transpose the term bitmaps into bitmasks, with one column per document and one row per 64 terms."""
        masks = np.zeros((-(-len(term_ids) // _MASK_BITS), self._size, 8), np.uint8)
        for start in range(0, len(term_ids), 8):
            has_term = np.unpackbits(
                self._bitmaps[term_ids[start : start + 8]], axis=1, count=self._size
            )
            bits = has_term << np.arange(len(has_term), dtype=np.uint8)[:, None]
            masks[start // _MASK_BITS, :, start // 8 % 8] = np.bitwise_or.reduce(bits)
        return masks.view(np.uint64)[:, :, 0]

    def _scores(
        self,
        doc_indices: np.ndarray,
        masks: np.ndarray,
        term_ids: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        bits = np.unpackbits(
            np.ascontiguousarray(masks.T).view(np.uint8), axis=1, bitorder="little"
        )
        doc_pos, term_pos = np.nonzero(bits)
        term_freqs = self._counts[
            np.searchsorted(
                self._places, term_ids[term_pos] * self._size + doc_indices[doc_pos]
            )
        ]
        scores = np.zeros(len(doc_indices), np.int64)
        np.add.at(
            scores,
            doc_pos,
            weights[term_pos]
            * _saturate_term_frequencies(
                term_freqs, self._damping[doc_indices[doc_pos]]
            ),
        )
        self.scored += len(doc_indices)
        return scores


def _saturate_term_frequencies(
    term_freqs: np.ndarray, damping: np.ndarray
) -> np.ndarray:
    return 10**9 * term_freqs // (1000 * term_freqs + damping)


def _sum_by_mask(masks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the values selected by each mask's set bits, using one lookup table per byte."""
    mask_bytes = np.ascontiguousarray(masks)[:, :, None].view(np.uint8)
    bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    sums = np.zeros(masks.shape[1], np.int64)
    for start in range(0, len(values), 8):
        chunk = values[start : start + 8]
        sums += (bits[:, : len(chunk)] @ chunk)[
            mask_bytes[start // _MASK_BITS, :, start // 8 % 8]
        ]
    return sums


def _count_terms(text: bytes) -> tuple[list[tuple[bytes, int]]]:
    return (list(Counter(text.translate(_TERM_BYTES).split()).items()),)


def _iter_document_shards(
    batches: Iterator[pa.RecordBatch], max_docs: int
) -> Iterator[list[tuple[int | None, bytes]]]:
    documents, shard_bytes = [], 0
    for doc_id, text in (row for batch in batches for row in iter_batch_rows(batch)):
        if normalized_text := text.translate(_TERM_BYTES).strip():
            documents.append((doc_id, normalized_text))
            shard_bytes += len(normalized_text)
        if len(documents) == max_docs or shard_bytes >= _TARGET_SHARD_BYTES:
            yield documents
            documents, shard_bytes = [], 0
    if documents:
        yield documents


def _build_shard_postings(
    shard_id: int, documents: list[tuple[int | None, bytes]]
) -> pa.RecordBatch:
    ids, texts = zip(
        *sorted(documents, key=lambda document: (document[0] is None, document[0] or 0))
    )
    tokens = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
    doc_lengths = pc.list_value_length(tokens).to_numpy()
    terms = tokens.flatten().dictionary_encode()
    posting_keys = terms.indices.to_numpy().astype(np.int64) * len(ids) + np.repeat(
        np.arange(len(ids)), doc_lengths
    )
    posting_keys, counts = np.unique(posting_keys, return_counts=True)
    doc_freqs = np.append(np.bincount(posting_keys // len(ids)), len(ids))
    doc_indices = np.append(posting_keys % len(ids), np.arange(len(ids)))
    counts = np.append(counts, doc_lengths)
    starts = np.append(0, np.cumsum(doc_freqs))

    def to_binary_array(values: np.ndarray) -> pa.Array:
        offsets = (starts * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(doc_freqs),
            [None, pa.py_buffer(offsets), pa.py_buffer(values)],
        )

    null_ids = pa.nulls(len(terms.dictionary), pa.list_(pa.int64()))
    return pa.record_batch(
        {
            "shard": np.full(len(doc_freqs), shard_id),
            "term": pa.concat_arrays(
                [terms.dictionary.view(pa.binary()), pa.nulls(1, pa.binary())]
            ),
            "documents": doc_freqs.astype(np.int32),
            "occurrences": np.add.reduceat(counts, starts[:-1]),
            "numbers": to_binary_array(doc_indices.astype(_NUMBER)),
            "counts": to_binary_array(counts.astype(_COUNT)),
            "ids": pa.concat_arrays([null_ids, pa.array([ids], null_ids.type)]),
        }
    )


def _weight_query_terms(
    query_terms: DataFrame, postings: DataFrame, num_docs: int
) -> DataFrame:
    """Return each query's IDF-weighted terms, dropping those that cannot contribute to a score."""
    idf = F.floor(
        1000 * F.ln((2.0 * num_docs + 2) / (2.0 * F.sum("documents") + 1))
    ).alias("weight")
    weights = postings.groupBy("term").agg(idf).filter(F.col("weight") > 0)
    weighted_term = F.struct(
        "term", (F.col("weight") * F.col("repeats")).alias("weight")
    )
    matched_terms = lookup(
        query_terms, weights, "term", "weight", how="inner", spread_by="query"
    )
    return matched_terms.groupBy("query").agg(
        F.collect_list(weighted_term).alias("terms")
    )


def _assign_query_blocks(queries: DataFrame, block_terms: int) -> DataFrame:
    running_totals = (
        build_ordered_groups(queries, [], ["query"])
        .with_running_sum("through", F.size("terms"))
        .to_frame()
    )
    return running_totals.select(
        "query",
        "terms",
        F.floor((F.col("through") - F.size("terms")) / block_terms).alias("block"),
    )


def _search_shards(
    rows: DataFrame, queries: Broadcast, scorer: BM25Scorer, count: int
) -> DataFrame:
    def search_shard(table: pa.Table) -> pa.Table:
        shard = Shard(table, scorer)
        term_lists = queries.value["terms"].combine_chunks()
        terms, weights = term_lists.flatten().flatten()
        term_ids = (
            pc.index_in(terms, shard.terms).fill_null(-1).to_numpy().astype(np.int64)
        )
        offsets = np.cumsum(pc.list_value_length(term_lists).to_numpy())[:-1]
        results = [np.zeros((3, 0), np.int64)]
        encoded_queries = zip(
            queries.value["query"].to_pylist(),
            np.split(term_ids, offsets),
            np.split(weights.to_numpy(), offsets),
        )
        for query_id, query_term_ids, query_weights in encoded_queries:
            if (in_shard := query_term_ids >= 0).any():
                doc_indices, scores = shard.best(
                    query_term_ids[in_shard], query_weights[in_shard], count
                )
                results.append(
                    np.stack([np.full(len(doc_indices), query_id), doc_indices, scores])
                )
        query_id, doc_indices, scores = np.hstack(results)
        return pa.table(
            {"query": query_id, "doc_id": shard.ids.take(doc_indices), "score": scores}
        )

    # Cost depends on the queries, so use an explicit partition count to stop AQE from coalescing shards by size.
    repartitioned = rows.repartition(get_shuffle_partitions(rows.sparkSession), "shard")
    return repartitioned.groupBy("shard").applyInArrow(search_shard, _RESULT_SCHEMA)


def _top_k_per_query(candidates: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` rows per query. Spark applies the limit in each task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= count)
