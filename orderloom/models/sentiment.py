"""Detect negative reviews from the comment text alone, including those with a missing or invalid score."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.orders import has_valid_score, is_low_score
from orderloom.functions.text import normalize_text, extract_words
from orderloom.models import DEFAULT_CUTOFF
from orderloom.plans.silver import cast_to_silver_schema
from orderloom.plans.tables import open_tables
from orderloom.sources.scratch import materialize, create_scratch_directory

_HASH_BUCKETS = 2**16
_MAX_ITERATIONS = 25
# L2 regularization strength, roughly equivalent to this many comments.
_PRIOR_COMMENTS = 0.5


def score_comments(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Train on reviews before the cutoff and predict ``low_probability`` for those with text dated on or after it."""
    message_col = "review_comment_message"
    comments = materialize(
        cast_to_silver_schema(reviews, "reviews")
        .dropna(subset=["review_creation_date", message_col])
        .select(
            "review_id",
            "order_id",
            "review_creation_date",
            F.when(has_valid_score(), is_low_score().cast("int")).alias("is_low"),
            extract_words(normalize_text(F.col(message_col))).alias("words"),
        )
    ).filter(F.size("words") > 0)
    is_before_cutoff = F.col("review_creation_date").cast("date") < cutoff
    train_df = comments.filter(is_before_cutoff).dropna(subset="is_low")
    inference_df = comments.filter(~is_before_cutoff)

    train_count, low_count = train_df.agg(
        F.count("*"), F.count_if(F.col("is_low") == 1)
    ).first()
    if 0 < low_count < train_count:
        predictions = _train(train_df, train_count).transform(
            _with_features(inference_df)
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        predictions = inference_df
        probability = F.lit((low_count + 1) / (train_count + 2))
    return predictions.select(
        *comments.drop("words").columns, probability.alias("low_probability")
    )


def review_text_low_score(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the complaint probability of each commented review on or after the cutoff."""
    return score_comments(open_tables(spark, data_dir).raw("reviews"), cutoff)


def _train(comments: DataFrame, comment_count: int) -> LogisticRegressionModel:
    classifier = LogisticRegression(
        labelCol="is_low",
        maxIter=_MAX_ITERATIONS,
        regParam=_PRIOR_COMMENTS / comment_count,
        standardization=False,
    )
    # A freshly fitted model references its session, which cannot be sent to executors. Save and reload to drop it.
    path = f"{create_scratch_directory(comments.sparkSession, 'model')}/complaints"
    classifier.fit(_with_features(comments)).save(path)
    return LogisticRegressionModel.load(path)


def _with_features(comments: DataFrame) -> DataFrame:
    """Add hashed unigram and bigram features, L2-normalized to offset comment length. Bigrams capture negation."""
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(comments)
    with_terms = with_bigrams.withColumn("terms", F.concat("words", "pairs"))
    hashed = HashingTF(
        numFeatures=_HASH_BUCKETS, binary=True, inputCol="terms", outputCol="present"
    ).transform(with_terms)
    return Normalizer(inputCol="present", outputCol="features").transform(hashed)
