import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from orderloom.llm import jobs
from orderloom.llm.search import BM25Scorer, Shard, build_index, search
from tests.comparing import assert_same_rows
from tests.llm.documents import documents, make_edge_case_rows, generate_text

QUERY_SCHEMA = "item_id long, text string, query string, terms string, score string"


def count_terms(text):
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(term.encode().lower() for term in terms)


def brute_force_search(docs, queries, top_k=10):
    doc_terms = [
        (doc_id, terms) for doc_id, text, *_ in docs if (terms := count_terms(text))
    ]
    total_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)
    num_docs = len(doc_terms)
    idf = {
        term: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    length_norms = [
        8 * (25 + 75 * terms.total() * num_docs // total_terms)
        for _, terms in doc_terms
    ]
    for item_id, text in queries:
        query_terms, scored_docs = count_terms(text), []
        for (doc_id, terms), length_norm in zip(doc_terms, length_norms):
            matches = (
                (query_terms[term] * idf[term], terms[term])
                for term in query_terms.keys() & terms.keys()
            )
            if score := sum(
                weight * (10**9 * tf // (1000 * tf + length_norm))
                for weight, tf in matches
            ):
                scored_docs.append((-score, doc_id is None, doc_id))
        yield from (
            (item_id, rank, row[2], -row[0])
            for rank, row in enumerate(sorted(scored_docs)[:top_k], 1)
        )


def make_queries_df(spark, queries):
    return spark.createDataFrame(
        [(*query, "other", "other", "other") for query in queries], QUERY_SCHEMA
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    docs, queries = (
        jobs.read_table(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    result_df = jobs.benchmark_matches(spark, sample_dir)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df, list(brute_force_search(docs, queries)))


@pytest.mark.parametrize("shard_documents, block_terms", [(8192, 50_000), (17, 700)])
def test_edge_cases_ties_and_long_queries_match_brute_force(
    spark, shard_documents, block_terms
):
    rng = random.Random(1)
    docs = [
        (i, generate_text(rng, rng.randrange(1, 200))) for i in range(200)
    ] + make_edge_case_rows()
    docs += [(doc_id, "Tied_TEXT, É é9") for doc_id in [*range(-5, 400, 9), None]] + [
        (None, "rare"),
        (7000, "rare"),
    ]
    queries = [(i, generate_text(rng, 3 * i)) for i in range(12)]
    queries += [
        (20, None),
        (21, " ,"),
        (22, "absent"),
        (23, "tied É é tied"),
        (None, "RARE"),
        (None, "RARE"),
    ]
    queries += [(24, generate_text(rng, 3000)), (25, "🙂 12")]
    index = build_index(documents(spark, docs, "term", "shard"), shard_documents)
    assert_same_rows(
        search(index, make_queries_df(spark, queries), block_terms=block_terms),
        list(brute_force_search(docs, queries)),
    )


def test_prunes_masks_that_cannot_reach_top_k(spark):
    docs = [(i, f"often w{i % 7} " + "seldom" * (i % 100 == 0)) for i in range(5000)]
    index = build_index(documents(spark, docs).coalesce(1))
    shard = Shard(
        index.shards.toArrow(), BM25Scorer(index.documents, index.length, 8, 75)
    )
    term_ids = np.array(
        [shard.terms.to_pylist().index(term) for term in (b"often", b"w3", b"seldom")]
    )
    doc_indices, _ = shard.best(term_ids, np.array([1, 2000, 4600]), count=10)
    assert (
        doc_indices.tolist() == [*range(500, 5000, 700), 0, 100, 200]
        and shard.scored == 50
    )


def test_zero_idf_terms_and_empty_inputs_return_no_rows(spark):
    queries_df = make_queries_df(spark, [(1, "same")])
    index = build_index(documents(spark, [(n, "same") for n in range(600)]))
    assert (
        search(index, queries_df).count()
        == search(index, queries_df.limit(0)).count()
        == 0
    )
    assert search(build_index(documents(spark, [])), queries_df).count() == 0
