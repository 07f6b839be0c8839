"""Jobs that apply the LLM data operators to input tables. Each job takes a SparkSession and a data directory."""

import logging
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.embeddings import find_near_duplicate_vectors
from orderloom.llm.extraction import extract_main_text
from orderloom.llm.languages import identify_languages, train_language_model
from orderloom.llm.licenses import scan_licenses
from orderloom.llm.mixing import assign_cyclic_weights, plan_mix
from orderloom.llm.packing import pack_documents
from orderloom.llm.quality import apply_cutoffs, calibrate_cutoffs, with_signals
from orderloom.llm.search import build_index, search
from orderloom.llm.simhash import cluster_near_duplicates
from orderloom.llm.substrings import remove_repeated_passages
from orderloom.llm.surrogates import replace_personal_data
from orderloom.llm.texts import word_count
from orderloom.llm.toxicity import score_toxicity, train_toxicity_model
from orderloom.llm.whitening import fit_whitening, is_finite, compute_moments, whiten
from orderloom.sources.scratch import materialize, working_space

log = logging.getLogger(__name__)

# Spark config key for the pseudonymization secret. The default is public, so set it before releasing a corpus.
SURROGATE_SECRET_SETTING = "spark.orderloom.surrogateSecret"

TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
WHITENED_COMPONENTS = 16
# Scale (steps per unit) and offset used to quantize embeddings to integers before whitening.
GRID_STEPS, GRID_OFFSET = 64, 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_surrogate_secret(spark: SparkSession) -> str:
    if secret := spark.conf.get(SURROGATE_SECRET_SETTING, None):
        return secret
    log.warning(
        "%s is not set, so anyone can trace the surrogates back.",
        SURROGATE_SECRET_SETTING,
    )
    return "not-a-secret"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    predictions = identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "lang_shares")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, and return removed word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), whitespace_pattern, " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, "removed_spans"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = replace_personal_data(docs, get_surrogate_secret(spark))
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("surrogates").cast("long").alias("n_replaced"),
        "surrogates",
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, radius=4
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for a third of the documents are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(1, of=3)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token IDs."""
    chunks = packed_pieces(read_table(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` env variable."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(docs, path, END_OF_DOCUMENT_ID)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license notices in each document. ``score`` is the highest match similarity, or 0 if nothing matches."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches = F.filter("matches", lambda match: match["base"])
    matches = F.col("matches")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",").alias(
            "labels"
        ),
        F.coalesce(F.array_max(matches["similarity"]), F.lit(0.0)).alias("score"),
        "matches",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules for each document, using per-language cutoffs calibrated on labelled documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    signals = materialize(with_signals(docs).drop("text"))
    results = apply_cutoffs(
        signals, calibrate_cutoffs(signals, read_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.95 and flag the first vector in each cluster as ``kept``."""
    clusters = find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )
    return clusters.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    mix_plan = plan_mix(
        doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS), F.col("size")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit whitening on the distinct quantized embeddings and return each embedding's top components with diagnostics.

    ``deviation`` is the exact squared distance from the mean multiplied by ``n`` squared, or null on 64-bit overflow.
    ``identity_error`` is the maximum absolute difference between the whitened covariance and the identity matrix. Rows
    are dropped if :func:`~orderloom.llm.whitening.whiten` returns no result or quantization would overflow 64 bits.
    """
    is_in_range = (
        F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
        < 2**62 / GRID_STEPS
    )
    quantized = F.transform(
        "embedding", lambda x: F.floor(GRID_STEPS * x.cast("double")) + GRID_OFFSET
    )
    valid_embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite("embedding") & is_in_range
    )
    points = valid_embeddings.select("vec_id", quantized.alias("point"))
    with working_space(spark) as store:
        distinct_points = store(points.select("point").distinct())
        model = fit_whitening(distinct_points, "point", WHITENED_COMPONENTS)
        covariance = compute_moments(
            store(whiten(distinct_points, model, "point").select("whitened")),
            "whitened",
        ).covariance
        exploded = distinct_points.filter(F.size("point") == len(model.mean)).select(
            F.posexplode("point")
        )
        dimension_sums = [
            total
            for _, total in sorted(
                exploded.groupBy("pos").agg(F.try_sum("col")).collect()
            )
        ]

    n = F.lit(model.count).cast("long")
    totals = F.lit(dimension_sums).cast("array<long>")
    scaled_diffs = F.zip_with(
        "point", totals, lambda x, total: F.try_subtract(F.try_multiply(n, x), total)
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    whitened = whiten(points.withColumn("deviation", deviation), model, "point")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.variances / model.total_variance), "pos").alias("explained"),
        F.lit(float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))).alias(
            "identity_error"
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 10 documents for each benchmark item as candidates for test set contamination."""
    index = build_index(read_table(spark, data_dir, "documents"))
    return search(
        index,
        read_table(spark, data_dir, "benchmark"),
        count=10,
        saturation=8,
        length_percent=75,
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return a predicate for ``crc32(doc_id) % of == fold``. Rows with a null ID belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
