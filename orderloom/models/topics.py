"""Extract complaint themes from review comments and track their monthly volume.

A complaint word has high lift in low-scored comments relative to other comments. This filters out stop words and
product names without a language-specific list. Its theme is the longest exact phrase that contains it in most of
its complaints, which preserves negation. Comments are too short for a mixture model, and this approach is
deterministic and does not need the number of themes up front.

A theme may have any length. Enumerating every n-gram of a long clause would be quadratic, so only short n-grams are
enumerated, and longer phrases are reconstructed from overlapping shingles that recur together.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.analytics.reviews import (
    MIN_TERM_LETTERS,
    MIN_TERM_REVIEWS,
    get_scored_comments,
)
from orderloom.functions.dates import year_month
from orderloom.functions.orders import is_low_score
from orderloom.functions.text import normalize_text, extract_words
from orderloom.operators.joins import join_null_safe, lookup
from orderloom.plans.tables import open_tables
from orderloom.sources.scratch import materialize

# Besides meeting minimum support, a complaint word must be this many times as frequent in complaints as elsewhere.
MIN_LIFT = 3
# A phrase represents a word it contains if it occurs in more than this share of that word's complaints.
MIN_PHRASE_SHARE = 0.5

# Shingle size in words. Shorter phrases are enumerated directly; longer ones are built by chaining shingles.
_SHINGLE_WORDS = 9
_SHORT_WORD = rf"\S{{1,{MIN_TERM_LETTERS - 1}}}"
_CLAUSE_END = r"[.,;:!?()\n]+"


def find_complaint_words(comments: DataFrame) -> DataFrame:
    """Return each ``word`` overrepresented in complaints, with the number of ``complaints`` containing it."""
    count_exprs = (
        F.count_if(is_low_score()).alias("complaints"),
        F.count_if(~is_low_score()).alias("others"),
    )
    total_complaints, total_others = (
        max(count, 1) for count in comments.agg(*count_exprs).first()
    )
    has_min_lift = (
        F.col("complaints") / total_complaints
        >= MIN_LIFT * F.col("others") / total_others
    )
    words = comments.select(
        F.explode(F.array_distinct(F.flatten("clauses"))).alias("word"), "review_score"
    )
    word_counts = (
        words.filter(F.length("word") >= MIN_TERM_LETTERS)
        .groupBy("word")
        .agg(*count_exprs)
    )
    return word_counts.filter(has_min_lift & (F.col("complaints") >= MIN_TERM_REVIEWS))


def extract_phrases(complaints: DataFrame) -> DataFrame:
    """Extract each comment's distinct short n-grams within clauses, skipping any with a very short word at an end."""

    def has_min_length(word: Column) -> Column:
        return F.length(word) >= MIN_TERM_LETTERS

    def build_ngrams(clause: Column, start: Column) -> Column:
        max_length = F.least(F.size(clause) - start, F.lit(_SHINGLE_WORDS - 1))
        ngrams = F.transform(
            F.sequence(F.lit(1), max_length),
            lambda length: F.slice(clause, start + 1, length),
        )
        return F.filter(
            ngrams,
            lambda ngram: has_min_length(ngram[0])
            & has_min_length(F.element_at(ngram, -1)),
        )

    ngrams = F.transform(
        "clauses",
        lambda clause: F.flatten(
            F.transform(clause, lambda _, i: build_ngrams(clause, i))
        ),
    )
    phrases = F.transform(F.flatten(ngrams), lambda ngram: F.array_join(ngram, " "))
    return complaints.select(
        "comment", F.explode(F.array_distinct(phrases)).alias("phrase")
    )


def find_recurring_shingles(complaints: DataFrame) -> DataFrame:
    """Return the positions of shingles shared by several complaints, with their document frequency as ``uses``."""
    clauses = complaints.select(
        "comment", F.posexplode("clauses").alias("clause", "words")
    )
    start_positions = F.explode(
        F.sequence(F.lit(1), F.size("words") - _SHINGLE_WORDS + 1)
    )
    phrase = F.array_join(F.slice("words", "at", _SHINGLE_WORDS), " ").alias("phrase")
    with_positions = clauses.filter(F.size("words") >= _SHINGLE_WORDS).withColumn(
        "at", start_positions
    )
    shingles = with_positions.select("comment", "clause", "at", phrase)
    shingle_counts = shingles.groupBy("phrase").agg(
        F.count_distinct("comment").alias("uses")
    )
    return lookup(
        shingles,
        shingle_counts.filter(F.col("uses") >= MIN_TERM_REVIEWS),
        "phrase",
        "uses",
        how="inner",
    )


def reconstruct_passages(shingles: DataFrame) -> DataFrame:
    """Map each shingle to its full ``passage``: the most frequent chain of overlapping shingles containing it.

    A chain continues while the frequencies of adjacent shingles differ by less than a factor of two.
    """
    clause_window = Window.partitionBy("comment", "clause").orderBy("at")
    frequencies = F.col("uses"), F.lag("uses").over(clause_window)
    continues_chain = (F.lag("at").over(clause_window) == F.col("at") - 1) & (
        F.least(*frequencies) > MIN_PHRASE_SHARE * F.greatest(*frequencies)
    )
    flagged = shingles.withColumn(
        "is_first", ~F.coalesce(continues_chain, F.lit(False))
    )
    chains = flagged.withColumn(
        "chain", F.count_if("is_first").over(clause_window)
    ).groupBy("comment", "clause", "chain")
    ordered_shingles = F.sort_array(F.collect_list(F.struct("at", "phrase")))[
        "phrase"
    ].alias("links")
    chain_counts = chains.agg(ordered_shingles).groupBy("links").count()

    new_words = F.transform(
        "links",
        lambda shingle, i: F.when(i == 0, shingle).otherwise(
            F.substring_index(shingle, " ", -1)
        ),
    )
    passage = F.regexp_replace(
        F.array_join(new_words, " "),
        rf"^(?:{_SHORT_WORD} )++|(?: {_SHORT_WORD})++$",
        "",
    )
    # Select passages by hash to avoid duplicating the full text for every shingle.
    hashed = chain_counts.withColumn("hash", F.xxhash64("links"))
    ranked = hashed.select(
        F.struct("count", F.size("links"), "hash").alias("rank"), "links"
    )
    best_chains = (
        ranked.select("rank", F.explode("links").alias("phrase"))
        .groupBy("phrase")
        .agg(F.max("rank")["hash"])
    )
    passages = hashed.select("hash", passage.alias("passage"))
    return lookup(
        best_chains.toDF("phrase", "hash"), passages, "hash", "passage", how="inner"
    ).drop("hash")


def assign_themes(
    phrases: DataFrame, complaint_words: DataFrame, passages: DataFrame
) -> DataFrame:
    """Return each complaint word's representative ``phrase`` and ``theme``: its full passage, or else the phrase.

    Single-word themes that are part of a longer theme, such as "not", are dropped.
    """
    recurring = (
        phrases.groupBy("phrase").count().filter(F.col("count") >= MIN_TERM_REVIEWS)
    )
    phrase_words = recurring.withColumn("words", F.split("phrase", " ")).withColumn(
        "word", F.explode("words")
    )
    candidates = lookup(
        phrase_words, complaint_words, "word", "complaints", how="inner"
    ).filter(F.col("count") > MIN_PHRASE_SHARE * F.col("complaints"))
    longest_phrase = F.max(F.struct(F.size("words"), "count", "phrase")).phrase.alias(
        "phrase"
    )
    selected = lookup(
        candidates.groupBy("word").agg(longest_phrase).select("phrase").distinct(),
        passages,
        "phrase",
        "passage",
    )
    themes = materialize(
        selected.select("phrase", F.coalesce("passage", "phrase").alias("theme"))
    )
    multiword_themes = (
        themes.select("theme").filter(F.col("theme").contains(" ")).distinct()
    )
    return themes.join(
        multiword_themes.select(
            F.explode(F.split("theme", " ")).alias("phrase")
        ).distinct(),
        "phrase",
        "left_anti",
    )


def compute_theme_volumes(reviews: DataFrame) -> DataFrame:
    """Return the complaint count, mean score and share of the month's complaints for each month and theme.

    A complaint counts towards every theme it mentions, or towards the null theme if it mentions none. A long theme
    matches on any of its representative shingles.
    """
    clauses = F.split(
        normalize_text(F.col("review_comment_message"), keep_accents=False), _CLAUSE_END
    )
    comments = materialize(
        get_scored_comments(reviews).select(
            F.monotonically_increasing_id().alias("comment"),
            year_month("review_creation_date"),
            "review_score",
            F.transform(clauses, lambda clause: extract_words(clause)).alias("clauses"),
        )
    )
    complaints = comments.filter(is_low_score())
    shingles = materialize(find_recurring_shingles(complaints))
    phrases = materialize(
        extract_phrases(complaints).union(
            shingles.select("comment", "phrase").distinct()
        )
    )
    themes = assign_themes(
        phrases, find_complaint_words(comments), reconstruct_passages(shingles)
    )
    comment_themes = (
        lookup(phrases, themes, "phrase", "theme", how="inner")
        .select("comment", "theme")
        .distinct()
    )

    volumes = (
        complaints.join(comment_themes, "comment", "left")
        .groupBy("year_month", "theme")
        .agg(F.count("*").alias("reviews"), F.avg("review_score").alias("avg_score"))
    )
    monthly_totals = complaints.groupBy("year_month").agg(
        F.count("*").alias("month_reviews")
    )
    return join_null_safe(volumes, monthly_totals, ["year_month"], "inner").withColumn(
        "month_share", F.col("reviews") / F.col("month_reviews")
    )


def review_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recurring themes of low-scored comments with their monthly volumes."""
    return compute_theme_volumes(open_tables(spark, data_dir).raw("reviews"))
