import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from orderloom.llm import jobs
from orderloom.llm.simhash import (
    find_pairs_within_radius,
    drop_near_duplicates,
    build_bucket_masks,
    cluster_near_duplicates,
)
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.documents import (
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def compute_reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def brute_force_clusters(rows, radius=4):
    fingerprints = [compute_reference_simhash(row[1]) for row in rows]
    clusters = []
    for fingerprint in set(fingerprints):
        neighbors = [
            cluster
            for cluster in clusters
            if any((fingerprint ^ other).bit_count() <= radius for other in cluster)
        ]
        clusters = [cluster for cluster in clusters if cluster not in neighbors] + [
            {fingerprint}.union(*neighbors)
        ]
    for cluster in clusters:
        members = [
            (row[0], fingerprint)
            for row, fingerprint in zip(rows, fingerprints)
            if fingerprint in cluster
        ]
        cluster_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from (
            (doc_id, fingerprint, cluster_id) for doc_id, fingerprint in members
        )


def make_near_duplicate_docs():
    """Generate chains of texts with successive one-word edits, plus one large group of exact duplicates."""
    rng, texts = random.Random(1), []
    for _ in range(25):
        words = generate_text(rng, 400).split()
        for _ in range(8):
            words[rng.randrange(400)] = "EDIT"
            texts.append(" ".join(words))
    texts += [texts[0]] * 100 + ["One", "one", "É", "é", "a b c"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("tile_size", [2048, 2])
def test_clusters_match_brute_force_regardless_of_tile_size(
    spark, configured, tile_size
):
    rows = make_near_duplicate_docs() + make_edge_case_rows()
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = cluster_near_duplicates(
            documents(spark, rows, "fingerprint", "key"), tile_size=tile_size
        ).collect()
    expected = list(brute_force_clusters(rows))
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, cluster_id)
            for doc_id, fingerprint, cluster_id in actual
        ],
        expected,
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 50


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = make_near_duplicate_docs() + make_edge_case_rows()
    deduplicated_df = drop_near_duplicates(documents(spark, rows, "key", "a.b"))
    assert deduplicated_df.columns == ["doc_id", "text", "lang", "source", "key", "a.b"]
    # ID 9007 has two unrelated texts, so both rows are retained.
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [
            (doc_id,)
            for doc_id in [*{row[2] for row in brute_force_clusters(rows)}, 9007]
        ],
    )


def test_deduplication_shuffles_documents_once(spark, configured):
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            drop_near_duplicates(documents(spark, make_edge_case_rows()))
        )
    # One exchange for the documents and one for the IDs to keep.
    assert plan.count("hashpartitioning") == 2


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("fingerprints", [10, 10**6, 10**9, 10**11])
def test_fingerprints_at_hamming_distance_four_share_a_bucket(fingerprints):
    masks = build_bucket_masks(fingerprints, 4, 16_384)
    rng = random.Random(1)
    assert (
        len(masks) <= 35
        and 2 ** (masks[0] % 2**64).bit_count() * 16_384 >= fingerprints
    )
    for _ in range(3000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


def test_popcount_pruning_preserves_all_matching_pairs():
    values = np.random.default_rng(1).integers(0, 2**16, 700).astype(np.uint64)
    values = values[np.argsort(np.bitwise_count(values))]
    actual = {
        pair
        for rows, columns in find_pairs_within_radius(values, values, 2)
        for pair in zip(rows, columns)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 2))
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in brute_force_clusters(rows)
    ]
    assert_same_rows(jobs.simhash_classes(spark, sample_dir), expected)
