"""Linear models returned as column expressions, so that inference is a plain projection."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup
from orderloom.sources.scratch import cached

# L2 regularization strength in equivalent rows. Keeps coefficients finite for rare categories and separable data.
_PRIOR_ROWS = 1.0
# Target encoding smoothing: the global mean is weighted as this many rows in each category.
_CATEGORY_PRIOR_ROWS = 3


def with_category_mean(
    df: DataFrame, category_col: str, label: Column, output_col: str
) -> DataFrame:
    """Add a leave-one-out target encoding: the mean ``label`` of the other rows in the same category.

    Null labels are excluded from the means, and small categories are smoothed towards the global mean.
    """
    labelled = df.withColumn("_label", label.cast("double"))
    category_totals = labelled.groupBy(category_col).agg(
        F.sum("_label").alias("_total"), F.count("_label").alias("_rows")
    )
    global_mean = labelled.agg(F.avg("_label")).scalar()
    leave_one_out_sum = F.coalesce("_total", F.lit(0)) - F.coalesce("_label", F.lit(0))
    leave_one_out_count = F.coalesce("_rows", F.lit(0)) - F.isnotnull("_label").cast(
        "int"
    )
    smoothed_mean = (leave_one_out_sum + _CATEGORY_PRIOR_ROWS * global_mean) / (
        leave_one_out_count + _CATEGORY_PRIOR_ROWS
    )
    joined = lookup(labelled, category_totals, category_col, "_total", "_rows")
    return joined.withColumn(output_col, smoothed_mean).drop(
        "_label", "_total", "_rows"
    )


def fit(
    train_df: DataFrame, features: Sequence[Column], label: Column, family: str
) -> Column:
    """Fit a ``gaussian`` or ``binomial`` GLM and return its prediction expression, or null if no rows are labelled.

    Missing features are mean-imputed, and values are clipped to the training range. The solver is Newton's method,
    which converges deterministically in a few passes over the data.
    """
    values = F.array(*(value.cast("double") for value in (label, *features)))
    unpivoted = train_df.filter(label.isNotNull()).select(
        F.posexplode(values).alias("index", "value")
    )
    agg_exprs = (
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.avg("value").alias("mean"),
    )
    # Collects one row for the label, followed by one per feature.
    column_stats = sorted(
        unpivoted.groupBy("index").agg(*agg_exprs, F.count("*").alias("rows")).collect()
    )
    if not column_stats:
        return F.lit(None).cast("double")
    label_stats, *column_stats = column_stats
    inputs = [
        F.least(
            F.greatest(F.coalesce(feature, F.lit(stats.mean)), F.lit(stats.low)),
            F.lit(stats.high),
        )
        for feature, stats in zip(features, column_stats)
        if stats.low != stats.high
    ]
    if not inputs or label_stats.low == label_stats.high:
        return F.lit(label_stats.mean)

    examples = train_df.filter(label.isNotNull()).select(
        array_to_vector(F.array(*inputs)).alias("features"),
        label.cast("double").alias("label"),
    )
    with cached(examples):
        model = GeneralizedLinearRegression(
            family=family, regParam=_PRIOR_ROWS / label_stats.rows
        ).fit(examples)
    terms = F.array(
        *(float(weight) * value for weight, value in zip(model.coefficients, inputs))
    )
    linear_predictor = F.aggregate(
        terms, F.lit(model.intercept), lambda acc, term: acc + term
    )
    return (
        1 / (1 + F.exp(F.negative(linear_predictor)))
        if family == "binomial"
        else linear_predictor
    )
