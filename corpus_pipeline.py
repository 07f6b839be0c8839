"""Five-stage pipeline from raw documents to packed training sequences, materializing the output of each stage.

All stages except the last preserve the input columns, including any extra columns regardless of their names.
Every stage accepts full texts of any length and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.jobs import (
    SOURCE_WEIGHTS,
    packed_pieces,
    read_table,
    get_surrogate_secret,
)
from orderloom.llm.languages import identify_languages, train_language_model
from orderloom.llm.mixing import assign_cyclic_weights, plan_mix, repeat_documents
from orderloom.llm.simhash import drop_near_duplicates
from orderloom.llm.surrogates import replace_personal_data
from orderloom.llm.texts import temp_column_name, word_count
from orderloom.operators.frames import column
from orderloom.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose dominant language is labelled in the corpus and scores at least ``MIN_LANGUAGE_SCORE``.

    Null texts and texts without letters are dropped. If no document has a label to train on, all are kept.
    Duplicate rows get the same result.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    struct_col = temp_column_name("others")
    scored = identify_languages(_pack_passthrough_columns(docs, struct_col), model)
    return _restore_columns(
        scored.filter(F.col("score") >= MIN_LANGUAGE_SCORE), struct_col, docs.columns
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping exactly one row with the smallest id per near-duplicate cluster.

    Null and empty texts form one cluster. A row with a null id is kept only if its cluster has no other candidate.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for modified texts.

    No rows are dropped. Duplicate rows get the same replacements, and null and empty texts are unchanged.
    """
    struct_col = temp_column_name("others")
    replaced = replace_personal_data(
        _pack_passthrough_columns(docs, struct_col), get_surrogate_secret(spark)
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("surrogates") > 0, F.length("text")).otherwise(
            F.col(struct_col)["n_chars"]
        )
        replaced = replaced.withColumn(
            struct_col, F.col(struct_col).withField("n_chars", n_chars)
        )
    return _restore_columns(replaced, struct_col, docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Copies keep their id, and null counts as its own source.

    Null and empty texts have size 0, and duplicate rows are sampled together. The result is repartitioned
    so that copies of a document rarely end up in the same sequence.
    """
    struct_col = temp_column_name("others")
    plan = plan_mix(
        _pack_passthrough_columns(docs, struct_col),
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        word_count(),
    )
    return _restore_columns(
        repeat_documents(plan).repartition(F.xxhash64("doc_id", "epoch")),
        struct_col,
        docs.columns,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicate and empty ones, into 4096-token sequences. Return the pieces and their ids."""
    pieces = packed_pieces(docs)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_per_class),
    ("pii", pseudonymize),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_passthrough_columns(docs: DataFrame, struct_col: str) -> DataFrame:
    """Select the operator inputs and pack all columns except ``text`` into a struct so they are not overwritten."""
    inputs = [name for name in ("doc_id", "text", "source") if name in docs.columns]
    return docs.select(
        *inputs,
        F.struct(*(column(name) for name in docs.columns if name != "text")).alias(
            struct_col
        )
    )


def _restore_columns(rows: DataFrame, struct_col: str, columns: list[str]) -> DataFrame:
    return rows.select(
        *(
            F.col("text") if name == "text" else F.col(struct_col)[name].alias(name)
            for name in columns
        )
    )
