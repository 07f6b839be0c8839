"""Iterative join-based graph algorithms. Intermediates are materialized to limit recomputation on executor loss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup
from orderloom.sources.scratch import materialize, materialize_counted, working_space

_CHECKPOINT_INTERVAL = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions: once as is, and once with ``source`` and ``target`` swapped."""
    forward = F.struct("source", "target")
    backward = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    return edges.select(
        F.inline(F.array(forward, backward)), *edges.drop("source", "target").columns
    )


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``vertex`` of an undirected ``source``/``target`` edge list.

    Each iteration contracts every vertex into the lowest-hash vertex among itself and its neighbours. This shrinks
    any graph by a constant factor on average, so even a long chain takes a logarithmic number of iterations
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with working_space(undirected_edges.sparkSession) as store:
        edges, edge_count = materialize_counted(
            symmetrize_edges(undirected_edges.select("source", "target")), store
        )
        contractions: list[DataFrame] = []
        while edge_count or not contractions:
            # Use each seed twice: a hub first takes its lowest neighbour's label, then its other neighbours do too.
            seed = len(contractions) // 2
            min_priority = F.least(
                _random_priority("source", seed),
                F.min(_random_priority("target", seed)),
            )
            representatives = store(
                edges.groupBy("source").agg(min_priority.vertex.alias("leader"))
            )
            contractions.append(representatives)
            for endpoint in ("source", "target"):
                edges = _relabel(edges, endpoint, representatives)
            edges, edge_count = materialize_counted(
                edges.filter(F.col("source") != F.col("target")).distinct(), store
            )

        labels = contractions.pop()
        for contraction in reversed(contractions):
            labels = _relabel(contraction, "leader", labels)
        return materialize(labels.toDF("vertex", "component"))


def page_rank(
    undirected_edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` of every ``vertex`` from undirected edges with a ``weight``."""
    symmetric_edges = materialize(symmetrize_edges(undirected_edges))
    vertices, vertex_count = materialize_counted(
        symmetric_edges.groupBy("source").agg(
            F.count("*").alias("degree"), F.sum("weight").alias("strength")
        )
    )
    normalized = lookup(symmetric_edges, vertices, "source", "strength").withColumn(
        "share", F.col("weight") / F.col("strength")
    )
    edges = materialize(normalized.select("source", "target", "share"))

    uniform_score = 1 / max(vertex_count, 1)
    scores = vertices.select("source", F.lit(uniform_score).alias("score"))
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        # Edges are symmetric, so every vertex has an incoming edge and none is dropped here.
        incoming_score = F.sum(F.col("score") * F.col("share"))
        scores = (
            lookup(edges, scores, "source", "score", how="inner")
            .groupBy(F.col("target").alias("source"))
            .agg(
                ((1 - damping) * uniform_score + damping * incoming_score).alias(
                    "score"
                )
            )
        )
    return scores.join(vertices, "source").select(
        F.col("source").alias("vertex"), "degree", "score"
    )


def _random_priority(vertex_col: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), vertex_col).alias("draw"),
        F.col(vertex_col).alias("vertex"),
    )


def _relabel(df: DataFrame, vertex_col: str, representatives: DataFrame) -> DataFrame:
    """Replace each vertex in ``vertex_col`` with its representative, leaving unmatched vertices unchanged."""
    joined = lookup(
        df, representatives.toDF(vertex_col, "_leader"), vertex_col, "_leader"
    )
    return joined.withColumn(vertex_col, F.coalesce("_leader", vertex_col)).drop(
        "_leader"
    )
