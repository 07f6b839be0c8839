import itertools
import math

import numpy as np
import pytest

from orderloom.llm import jobs
from orderloom.llm.caps import CapFilters
from orderloom.llm.embeddings import SAMPLE_VECTORS, find_near_duplicate_vectors
from orderloom.llm.regions import FilterPlan
from tests.comparing import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, n_links string"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.standard_normal(vectors.shape)
    return cosine * vectors + math.sqrt(1 - cosine**2) * l2_normalize(
        noise - vectors * (noise * vectors).sum(1, keepdims=True)
    )


def make_clustered_vectors(rng, count, dimensions, mean_cosine, num_clusters=1):
    """Generate clustered unit vectors with a within-cluster cosine similarity of about ``mean_cosine``."""
    directions = l2_normalize(rng.standard_normal((num_clusters, dimensions)))[
        rng.integers(num_clusters, size=count)
    ]
    noise = rng.standard_normal((count, dimensions)) / math.sqrt(dimensions)
    return l2_normalize(
        math.sqrt(mean_cosine) * directions + math.sqrt(1 - mean_cosine) * noise
    )


def collect_near_duplicates(spark, rows, **options):
    df = spark.createDataFrame([(*row, "other") for row in rows], SCHEMA).repartition(3)
    return find_near_duplicate_vectors(df, **options).collect()


def brute_force_near_duplicates(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    labels = np.arange(len(vectors))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = next_labels
    return list(
        zip(range(len(vectors)), (adjacency.sum(axis=1) - 1).tolist(), labels.tolist())
    )


def test_list_decoding_finds_exactly_the_filters_above_the_threshold():
    filters = CapFilters(
        np.eye(64, dtype=np.float32), code_words=5, threshold=0.25, codes=1, seed=1
    )
    blocks, code_words = filters.code(0)
    directions = np.zeros((5**4, 64))
    for filter_id, word_indices in enumerate(itertools.product(range(5), repeat=4)):
        directions[filter_id, blocks.ravel()] = code_words[
            range(4), word_indices
        ].ravel()
    vectors = l2_normalize(np.random.default_rng(2).standard_normal((50, 64)))
    expected = set(zip(*np.nonzero(vectors @ directions.T >= 0.25)))
    assert len(expected) > 100 and set(zip(*filters.decode(vectors))) == expected


@pytest.mark.parametrize("dimensions", [64, 300])
def test_links_pairs_just_above_threshold_but_not_below(spark, dimensions):
    rng = np.random.default_rng(1)
    centers = l2_normalize(rng.standard_normal((1000, dimensions)))
    vectors = np.vstack(
        [
            centers,
            make_vectors_at_cosine(rng, centers[:500], 0.9501),
            make_vectors_at_cosine(rng, centers[500:], 0.9499),
        ]
    )
    link_counts = {
        row.vec_id: row.n_links
        for row in collect_near_duplicates(spark, enumerate(vectors.tolist()))
    }
    assert np.mean([link_counts[vec_id] for vec_id in range(500)]) > 0.98
    assert not any(link_counts[vec_id] for vec_id in range(500, 1000))


@pytest.mark.parametrize("tile_size", [1024, 40])
def test_clusters_duplicates_and_chains_match_brute_force(spark, tile_size):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.standard_normal((100, 64)))
    cluster = make_vectors_at_cosine(
        rng, np.repeat(base_vectors[:1], 150, axis=0), 0.995
    )
    chain = list(
        itertools.accumulate(
            range(12),
            lambda prev, _: make_vectors_at_cosine(rng, prev, 0.97),
            initial=base_vectors[1:2],
        )
    )
    vectors = rng.permutation(
        np.vstack([base_vectors, cluster, cluster[:5], 3 * base_vectors[2:4], *chain])
    )
    actual = collect_near_duplicates(
        spark, enumerate(vectors.tolist()), recall=0.99999, tile_size=tile_size
    )
    assert_same_rows(actual, brute_force_near_duplicates(vectors))


@pytest.mark.parametrize("mean_cosine, crowds", [(0.5, 1), (0.8, 1), (0.8, 4)])
def test_comparisons_scale_subquadratically_on_correlated_vectors(mean_cosine, crowds):
    def count_comparisons(count):
        vectors = make_clustered_vectors(
            np.random.default_rng(4), count, 64, mean_cosine, crowds
        )
        _, filter_ids, is_probe = FilterPlan.fit(
            vectors[:SAMPLE_VECTORS], 64, count, 0.95, 0.995, 0
        ).decode(vectors)
        buckets = np.unique(filter_ids, return_inverse=True)[1]
        member_counts = np.bincount(buckets, ~is_probe)
        probe_counts = np.bincount(buckets, is_probe)
        assert member_counts.max() < 100
        return (
            member_counts * (member_counts - 1) / 2 + member_counts * probe_counts
        ).sum()

    assert count_comparisons(16_000) < 7 * count_comparisons(4000)


@pytest.mark.parametrize(
    "dimensions, mean_cosine, crowds",
    [(64, 0.5, 3), (64, 0.8, 1), (768, 0.8, 1), (8, 0.0, 1)],
)
def test_links_correlated_vectors_with_high_recall_and_no_overcounting(
    spark, dimensions, mean_cosine, crowds
):
    rng = np.random.default_rng(5)
    centers = np.vstack(
        [
            make_clustered_vectors(rng, 600, dimensions, mean_cosine, crowds),
            make_clustered_vectors(rng, 100, dimensions, 0),
        ]
    )
    near_duplicates = make_vectors_at_cosine(
        rng, np.repeat(centers[:1], 20, axis=0), 0.998
    )
    vectors = np.vstack(
        [centers, make_vectors_at_cosine(rng, centers, 0.9501), near_duplicates]
    )
    actual = np.array(
        [
            row.n_links
            for row in sorted(
                collect_near_duplicates(
                    spark, enumerate(vectors.tolist()), tile_size=30
                )
            )
        ]
    )
    expected = np.array(
        [n_links for _, n_links, _ in brute_force_near_duplicates(vectors)]
    )
    assert (actual <= expected).all() and actual[1:700].sum() > 0.97 * expected[
        1:700
    ].sum()


def test_keeps_lowest_vector_id_per_cluster(spark, tmp_path):
    rows = [
        (5, [1.0, 0.0]),
        (3, [1.0, 0.3]),
        (9, [1.0, 0.6]),
        (1, [0.0, 1.0]),
        (2, None),
    ]
    spark.createDataFrame([(*row, "other") for row in rows], SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = [
        (5, 1, 3, False),
        (3, 2, 3, True),
        (9, 1, 3, False),
        (1, 0, 1, True),
        (2, 0, 2, True),
    ]
    assert_same_rows(jobs.embedding_classes(spark, str(tmp_path)), expected)


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e200, 2e200]),
        (22, [1.0, 2.0, 0.0]),
        (None, [-1.0, 0.0]),
    ]
    expected = [(vec_id, 0, vec_id) for vec_id in range(14)]
    expected += [(20, 2, 20), (20, 2, 20), (None, 2, 20), (22, 0, 22), (None, 0, None)]
    assert_same_rows(collect_near_duplicates(spark, rows), expected)


def test_handles_empty_input(spark):
    assert collect_near_duplicates(spark, []) == []
