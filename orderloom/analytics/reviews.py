"""Text analysis of customer review comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.orders import has_valid_score, is_low_score
from orderloom.functions.text import normalize_text, extract_words
from orderloom.plans.silver import cast_to_silver_schema
from orderloom.plans.tables import open_tables

MIN_TERM_LETTERS = 3
MIN_TERM_REVIEWS = 5


def get_scored_comments(reviews: DataFrame) -> DataFrame:
    """Return the raw reviews that have a comment and a valid score, with exact duplicates removed."""
    return cast_to_silver_schema(
        reviews.dropna(subset="review_comment_message").distinct(), "reviews"
    ).filter(has_valid_score())


def compute_term_scores(reviews: DataFrame) -> DataFrame:
    """Aggregate review counts and scores per case- and Unicode-normalized term, excluding rare terms."""
    terms = F.array_distinct(
        extract_words(normalize_text(F.col("review_comment_message")), MIN_TERM_LETTERS)
    )
    return (
        get_scored_comments(reviews)
        .select(F.explode(terms).alias("term"), "review_score")
        .groupBy("term")
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(is_low_score()).alias("low_reviews"),
            F.avg("review_score").alias("avg_score"),
        )
        .filter(F.col("reviews") >= MIN_TERM_REVIEWS)
    )


def review_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review scores by comment term. Low-scoring terms show what customers complain about."""
    return compute_term_scores(open_tables(spark, data_dir).raw("reviews"))
