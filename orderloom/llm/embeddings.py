"""Near-duplicate vectors: those that pass the same spherical-cap filter are compared exactly.

Equal vectors are merged first, and crowds are filtered around their own centres. A filter's vectors are compared in
tiles of bounded size, and a tile reports a count and one link per vector, so a large cluster is neither held by one
task nor written out as pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.regions import FilterPlan
from orderloom.llm.tiles import UnionFind, build_tile_pairs, with_component_min
from orderloom.operators.frames import repartition_for_fanout
from orderloom.operators.joins import lookup
from orderloom.sources.scratch import Materializer, materialize, working_space

# The rotation goes to every task, and takes a kilobyte per dimension.
MAX_DIMENSIONS = 65_536

# The filters are fitted on at most this many vectors, and on fewer if these would have more entries than this.
SAMPLE_VECTORS, SAMPLE_ENTRIES = 4096, 1 << 22

_VECTORS_PER_SLICE = 2048
_FILTERS_PER_MATMUL = 512


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.995,
    tile_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row, the latter being the smallest id that links lead to.

    Two rows are linked if a filter brings them together and the cosine of their ``embedding``, in double precision,
    is at least ``min_cosine``. A pair right at that cosine is found with about the probability ``recall``, a closer
    one more surely, and equal vectors always. There is no limit on a vector's links. The filters are fitted to the
    crowds in a sample of at most ``SAMPLE_VECTORS``, and every row passes through them.

    A vector that is null, empty or zero, or has a null or non-finite component, links with nothing, and vectors of
    different lengths do not link. A repeated row is another vector. A null id is never the smallest of several.
    Other input columns are ignored, and no rows give no rows.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("The cosine and the recall lie between 0 and 1.")
    rows = vectors.select(
        "vec_id",
        F.when(_is_valid_vector(F.col("embedding")), F.col("embedding")).alias(
            "vector"
        ),
    )
    with working_space(vectors.sparkSession) as store:
        merged = (
            rows.dropna(subset="vector")
            .groupBy("vector")
            .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
        )
        nodes = store(merged.withColumn("node", F.monotonically_increasing_id()))
        count, dimensions = nodes.agg(
            F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))
        ).first()
        if dimensions > MAX_DIMENSIONS:
            raise ValueError(f"Vectors have at most {MAX_DIMENSIONS} dimensions.")
        filters = FilterPlan.fit(
            _sample_unit_vectors(nodes, count, dimensions),
            dimensions,
            count,
            min_cosine,
            recall,
            seed,
        )
        tiles = store(
            _build_tiles(
                nodes, store(_assign_filters(nodes, filters)), tile_size, store
            )
        )
        compared = store(
            build_tile_pairs(tiles).mapInArrow(
                partial(_verify_tile_pairs, min_cosine),
                "node long, root long, links long",
            )
        )

        links = (
            compared.select("node", "root")
            .filter(F.col("node") != F.col("root"))
            .distinct()
        )
        counts = compared.groupBy("node").agg(F.sum("links").alias("links"))
        n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        classes = with_component_min(nodes, links.toDF("source", "target")).join(
            counts, "node", "left"
        )
        classes = materialize(classes.select("vector", n_links, "first_reachable"))
    return lookup(
        rows, classes, "vector", "n_links", "first_reachable", spread_by="vec_id"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("first_reachable", "vec_id").alias("component_id"),
    )


def _is_valid_vector(vector: Column) -> Column:
    # NaN sorts above infinity, and array_max passes over nulls.
    largest = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (
        (largest > 0)
        & (largest < float("inf"))
        & (F.size(F.array_compact(vector)) == F.size(vector))
    )


def _sample_unit_vectors(nodes: DataFrame, count: int, dimensions: int) -> np.ndarray:
    """Unit vectors that are drawn by their values, so that reruns agree."""
    size = min(SAMPLE_VECTORS, SAMPLE_ENTRIES // max(dimensions, 1))
    draw = F.xxhash64("vector")
    drawn = (
        nodes.filter(F.pmod(draw, F.lit(max(count, 1))) < size)
        .orderBy(draw)
        .limit(size)
    )
    return _to_unit_matrix(drawn.select("vector").toArrow()["vector"].combine_chunks())


def _assign_filters(nodes: DataFrame, filters: FilterPlan) -> DataFrame:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _VECTORS_PER_SLICE):
                part = batch.slice(start, _VECTORS_PER_SLICE)
                rows, numbers, is_visitor = filters.decode(
                    _to_unit_matrix(part["vector"])
                )
                yield pa.record_batch(
                    {
                        "node": part["node"].take(rows),
                        "group": numbers,
                        "is_visitor": is_visitor,
                    }
                )

    return nodes.select("node", "vector").mapInArrow(
        decode, "node long, group long, is_visitor boolean"
    )


def _build_tiles(
    nodes: DataFrame, passed: DataFrame, tile_size: int, store: Materializer
) -> DataFrame:
    """The vectors of every filter that has several, in tiles. Of filters with the very same vectors, one is enough.

    The tiles of visitors come last and have no partners of their own. A member's ``earlier`` lists its filters before
    this one, each number doubled, plus 1 where it is a visitor.
    """
    is_visitor = F.col("is_visitor")
    sizes = F.count_if(~is_visitor).alias("hosts"), F.count_if(is_visitor).alias(
        "visitors"
    )
    contents = passed.groupBy("group").agg(
        *sizes, F.bit_xor(F.xxhash64("node", is_visitor)).alias("members")
    )
    shared = contents.filter(
        (F.col("hosts") > 0) & (F.col("hosts") + F.col("visitors") > 1)
    )
    needed = shared.groupBy("hosts", "visitors", "members").agg(
        F.min("group").alias("group")
    )
    tile_counts = {
        name: F.ceil(F.col(name) / tile_size) for name in ("hosts", "visitors")
    }
    sized = store(needed.withColumns(tile_counts).drop("members"))

    lot = F.xxhash64("node")
    tile = F.when(is_visitor, F.col("hosts") + F.pmod(lot, "visitors")).otherwise(
        F.pmod(lot, "hosts")
    )
    last_partner = F.when(is_visitor, tile).otherwise(
        F.col("hosts") + F.col("visitors") - 1
    )
    seat = (2 * F.col("group") + is_visitor.cast("long")).alias("seat")
    place = F.struct(
        seat,
        "group",
        is_visitor,
        tile.alias("tile"),
        last_partner.alias("last_partner"),
    )
    placed = lookup(passed, sized, "group", *tile_counts, how="inner", spread_by="node")
    places = placed.groupBy("node").agg(
        F.sort_array(F.collect_list(place)).alias("places")
    )
    seated = repartition_for_fanout(places.join(nodes, "node"), "node").withColumn(
        "seats", F.col("places.seat")
    )
    dealt = seated.select(
        "node",
        "copies",
        "vector",
        "seats",
        F.posexplode("places").alias("before", "place"),
    )
    member = F.struct(
        "node",
        "copies",
        "vector",
        "place.is_visitor",
        F.slice("seats", 1, "before").alias("earlier"),
    )
    return dealt.groupBy("place.group", "place.tile", "place.last_partner").agg(
        F.collect_list(member).alias("members")
    )


def _verify_tile_pairs(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Per pair of tiles and vector, the rows it is linked to and the root of its component there."""
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            members = (
                pa.concat_arrays([left.values, right.values])
                if right.is_valid
                else left.values
            )
            # A pair may share many filters, and belongs to the first of them.
            if members.field("is_visitor")[0].as_py() or _all_pairs_already_compared(
                members.field("earlier")
            ):
                continue
            ours = slice(0, len(left))
            theirs = slice(len(left) if right.is_valid else 0, len(members))
            units = _to_unit_matrix(members.field("vector"))
            lengths = _get_list_lengths(members.field("vector"))
            is_link = (units[ours] @ units[theirs].T >= min_cosine) & (
                lengths[ours, None] == lengths[theirs]
            )
            rows, columns = np.nonzero(
                is_link if right.is_valid else np.triu(is_link, 1)
            )
            if (
                len(rows)
                and (
                    is_new := ~_already_compared_mask(
                        members.field("earlier"), rows, theirs.start + columns
                    )
                ).any()
            ):
                yield _summarize_links(
                    members, rows[is_new], theirs.start + columns[is_new]
                )


def _summarize_links(
    members: pa.StructArray, ours: np.ndarray, theirs: np.ndarray
) -> pa.RecordBatch:
    nodes = members.field("node").to_numpy()
    copies = members.field("copies").to_numpy()
    links = np.bincount(ours, copies[theirs], len(nodes)) + np.bincount(
        theirs, copies[ours], len(nodes)
    )
    forest = UnionFind(len(nodes))
    forest.link(ours, theirs)
    found = pa.record_batch(
        {"node": nodes, "root": nodes[forest.roots()], "links": links.astype(np.int64)}
    )
    return found.filter(links > 0)


def _all_pairs_already_compared(earlier: pa.ListArray) -> bool:
    seats, members = np.unique(earlier.flatten().to_numpy(), return_counts=True)
    return bool(((members == len(earlier)) & (seats % 2 == 0)).any())


def _already_compared_mask(
    earlier: pa.ListArray, ours: np.ndarray, theirs: np.ndarray
) -> np.ndarray:
    """Which pairs were compared in an earlier filter. Only their members, and the filters that two share, count."""
    linked = np.flatnonzero(np.bincount(np.append(ours, theirs)))
    seats = earlier.take(linked).flatten().to_numpy()
    rows = np.repeat(np.arange(len(linked)), _get_list_lengths(earlier)[linked])
    _, filters, sizes = np.unique(seats // 2, return_inverse=True, return_counts=True)
    parts, columns = divmod(
        np.where(sizes > 1, np.cumsum(sizes > 1) - 1, -1)[filters], _FILTERS_PER_MATMUL
    )
    hosted = np.zeros((len(linked), len(linked)), bool)
    for part in range(parts.max(initial=-1) + 1):
        chosen = parts == part
        hosts, guests = np.zeros(
            (2, len(linked), columns[chosen].max() + 1), np.float32
        )
        hosts[rows[chosen], columns[chosen]], guests[rows[chosen], columns[chosen]] = (
            seats[chosen] % 2 == 0,
            1,
        )
        hosted |= hosts @ guests.T > 0
    return (hosted | hosted.T)[
        np.searchsorted(linked, ours), np.searchsorted(linked, theirs)
    ]


def _to_unit_matrix(vectors: pa.ListArray) -> np.ndarray:
    """The vectors as rows of length 1 in double precision, shorter ones padded with zeros."""
    lengths = _get_list_lengths(vectors)
    rows = np.zeros((len(vectors), lengths.max(initial=1)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _get_list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()
