"""Near-duplicate detection with SimHash, using an exact, tiled comparison of fingerprints.

Distinct fingerprints are sorted by population count (popcount) and split into tiles. Hamming distances between two
tiles are computed with XOR and popcount, unless their popcounts already differ by more than the radius.

That pruning only saves a constant factor of a quadratic job, so fingerprints are first hashed into buckets of a few
tiles each, using several bitmasks chosen so that any close pair agrees on at least one. Bucketing only partitions the
work: the resulting edges are the same with or without it.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderloom.llm.texts import (
    Words,
    row_key,
    temp_column_name,
    to_utf8_bytes,
    map_rows_in_arrow,
)
from orderloom.llm.tiles import UnionFind, build_tile_pairs, with_component_min
from orderloom.operators.frames import column
from orderloom.operators.joins import lookup
from orderloom.sources.scratch import (
    Materializer,
    materialize,
    materialize_counted,
    working_space,
)

_BITS = 64
_SEED = 42
_SHINGLES_PER_BLOCK = 16_384
_TILES_PER_BUCKET = 8
_ROWS_PER_CHUNK = 32


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a signed integer: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` is one shingle; one with no words hashes to 0.
    """
    words = Words(text.lower())
    shingle_length = min(shingle_words, words.count)
    num_shingles = words.count - shingle_length + 1 if words.count else 0
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BLOCK):
        shingles = words.runs(
            np.arange(start, min(start + _SHINGLES_PER_BLOCK, num_shingles)),
            shingle_length,
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_size: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints within Hamming distance ``radius`` share an edge, and ``component_id`` is the smallest id in the
    connected component. Null and empty texts have fingerprint 0 and cluster normally. Duplicate rows are preserved.
    A null id is chosen only if its cluster has no other id. ``tile_size`` does not affect the result.
    Texts are hashed without truncation, and a tied bit vote resolves to 0.
    Other input columns are ignored, and empty input produces empty output.
    """
    fingerprints, clusters = _cluster_fingerprints(
        docs, shingle_words, radius, tile_size
    )
    clustered = lookup(
        fingerprints, clusters, "fingerprint", "first_reachable", spread_by="key"
    )
    return clustered.select(
        "key.doc_id",
        "fingerprint",
        F.col("first_reachable.key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_size: int = 2048
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from :func:`cluster_near_duplicates`.

    Rows with the same id and text are deduplicated, with the remaining columns as a deterministic tiebreaker.
    All input columns pass through regardless of name, and empty input produces empty output.
    """
    _, clusters = _cluster_fingerprints(docs, shingle_words, radius, tile_size)
    key_col = temp_column_name("key")
    rank_col = temp_column_name("rank")
    canonical_keys = clusters.filter(F.col("first") == F.col("first_reachable")).select(
        _key_to_string(F.col("first.key")).alias(key_col)
    )
    # Spark applies the rank limit in each task before the shuffle, so heavily duplicated rows do not cause skew.
    tiebreaker = F.to_json(
        F.struct(*(column(name) for name in docs.columns if name != "text"))
    )
    keyed_docs = docs.withColumn(key_col, _key_to_string(row_key())).withColumn(
        rank_col, tiebreaker
    )
    deduplicated = keyed_docs.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    ).filter(F.col(rank_col) == 1)
    return deduplicated.join(canonical_keys, key_col, "left_semi").drop(
        key_col, rank_col
    )


def build_bucket_masks(
    num_fingerprints: int, radius: int, bucket_size: int
) -> list[int]:
    """Build bitmasks for buckets of about ``bucket_size``, such that any pair within ``radius`` agrees on at least one.

    The differing bits affect at most ``radius`` bands, so there is one mask per combination of the remaining bands.
    If the radius is too large for bucketing to save work, return a single zero mask, which gives one global bucket.
    """
    key_bits = math.ceil(math.log2(max(num_fingerprints / bucket_size, radius + 2)))
    for num_bands in range(radius + 1, _BITS + 1):
        band_width, matching_bands = _BITS // num_bands, num_bands - radius
        if math.comb(num_bands, matching_bands) >= 2**key_bits:
            break
        if band_width * matching_bands >= key_bits:
            band_mask = (1 << math.ceil(key_bits / matching_bands)) - 1
            masks = [
                sum(band_mask << band_width * band for band in bands)
                for bands in combinations(range(num_bands), matching_bands)
            ]
            return np.array(masks, np.uint64).view(np.int64).tolist()
    return [0]


def find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of pairs within ``radius`` for each chunk of ``left``. Inputs must be in ascending popcount order."""
    left_popcounts, right_popcounts = (
        np.bitwise_count(side).astype(int) for side in (left, right)
    )
    for start in range(0, len(left), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        low, high = np.searchsorted(
            right_popcounts,
            (left_popcounts[start] - radius, left_popcounts[chunk][-1] + radius + 1),
        )
        if low < high:
            is_close = np.bitwise_count(left[chunk, None] ^ right[low:high]) <= radius
            rows, columns = np.divmod(np.flatnonzero(is_close), high - low)
            yield start + rows, low + columns


def _key_to_string(key: Column) -> Column:
    """Build a string join key that needs no cast, so the window and the join share one shuffle of the texts."""
    return F.concat_ws(":", key["doc_id"], key["text_hash"])


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprint of each row key, and the first row of each distinct fingerprint and of its cluster."""
    if shingle_words < 1 or radius < 0:
        raise ValueError(
            "A shingle has at least one word, and the radius is not negative."
        )
    hashed = map_rows_in_arrow(
        docs.select("doc_id", "text"),
        lambda text: (compute_simhash(text, shingle_words),),
        "fingerprint long",
        to_utf8_bytes(),
    )
    fingerprints = materialize(hashed.select(row_key().alias("key"), "fingerprint"))
    with working_space(docs.sparkSession) as store:
        first_row = F.min(
            F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
        ).alias("first")
        nodes, num_nodes = materialize_counted(
            fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(first_row),
            store,
        )
        tiles = store(
            _build_tiles(
                nodes,
                build_bucket_masks(num_nodes, radius, _TILES_PER_BUCKET * tile_size),
                radius,
                tile_size,
                store,
            )
        )
        edges = (
            build_tile_pairs(tiles)
            .drop("group")
            .mapInArrow(partial(_build_tile_edges, radius), "source long, target long")
        )
        clusters = with_component_min(nodes, edges).withColumnRenamed(
            "node", "fingerprint"
        )
        return fingerprints, materialize(clusters)


def _build_tiles(
    nodes: DataFrame, masks: list[int], radius: int, tile_size: int, store: Materializer
) -> DataFrame:
    """Split buckets into tiles by popcount, recording for each tile the last one with a popcount within ``radius``.

    Only each bucket's popcount histogram (at most 65 rows) is sorted. Equal popcounts are spread across tiles by hash.
    """
    bucket_ids = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(F.lit(mask)))
            for mask in masks
        )
    )
    bucketed = nodes.select(
        "node", F.explode(bucket_ids).alias("group"), F.bit_count("node").alias("ones")
    )
    popcount_window = Window.partitionBy("group").orderBy("ones")
    histogram = bucketed.groupBy("group", "ones").agg(F.count("*").alias("size"))
    ranges = histogram.withColumns(
        {
            "before": F.sum("size").over(popcount_window) - F.col("size"),
            "in_reach": F.sum("size").over(
                popcount_window.rangeBetween(Window.unboundedPreceding, radius)
            ),
        }
    )
    tile_id = F.floor(
        (F.col("before") + F.pmod(F.xxhash64("node"), "size")) / tile_size
    ).alias("tile")
    last_candidate_tile = F.floor((F.max("in_reach") - 1) / tile_size).alias(
        "last_partner"
    )
    nodes_with_ranges = bucketed.join(store(ranges), ["group", "ones"])
    return nodes_with_ranges.groupBy("group", tile_id).agg(
        F.collect_list("node").alias("members"), last_candidate_tile
    )


def _build_tile_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each tile pair, yield the edges of a spanning forest that connects its fingerprints within ``radius``."""
    for batch in batches:
        for tile_pair in zip(batch["left"], batch["right"]):
            tiles = [
                tile.values.to_numpy().view(np.uint64)
                for tile in tile_pair
                if tile.is_valid
            ]
            tiles = [tile[np.argsort(np.bitwise_count(tile))] for tile in tiles]
            nodes = np.concatenate(tiles).view(np.int64)
            union_find = UnionFind(len(nodes))
            for left_indices, right_indices in find_pairs_within_radius(
                tiles[0], tiles[-1], radius
            ):
                union_find.link(
                    left_indices, len(nodes) - len(tiles[-1]) + right_indices
                )
            roots = nodes[union_find.roots()]
            if (has_parent := roots != nodes).any():
                yield pa.record_batch(
                    {"source": nodes[has_parent], "target": roots[has_parent]}
                )
