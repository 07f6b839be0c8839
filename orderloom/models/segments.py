"""Segment customers by recency, frequency and monetary value (RFM), for marketing."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.analytics.customers import (
    compute_rfm_metrics,
    get_identified_customer_orders,
)
from orderloom.concurrency import run_concurrently
from orderloom.plans.tables import open_tables

RFM_COLUMNS = ("recency_days", "orders", "revenue")

# K-means converges to a local optimum, so fit once per seed and keep the model with the lowest training cost.
_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 40
_CONVERGENCE_TOLERANCE = 0.005


def with_segments(customers: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a ``segment`` using k-means on standardized log RFM metrics. Segments are numbered by ascending spend."""
    log_cols = [F.log1p(F.greatest(F.col(name), F.lit(0))) for name in RFM_COLUMNS]
    stats = customers.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        )
    ).first()
    if not any(has_variance for _, _, has_variance in stats):
        return customers.withColumn("segment", F.lit(0))
    scaled_cols = [
        (col - mean) / stddev if has_variance else F.lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_cols, stats)
    ]

    features_df = customers.select(
        array_to_vector(F.array(*scaled_cols)).alias("features")
    )
    k_means = KMeans(
        k=num_segments, maxIter=_MAX_ITERATIONS, tol=_CONVERGENCE_TOLERANCE
    )
    models = run_concurrently(
        customers.sparkSession,
        _SEEDS,
        lambda seed: k_means.copy().setSeed(seed).fit(features_df),
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    centers = sorted(
        (center.tolist() for center in best_model.clusterCenters()),
        key=lambda center: center[::-1],
    )

    distances = F.array(
        *(
            sum((col - coord) ** 2 for col, coord in zip(scaled_cols, center))
            for center in centers
        )
    )
    return customers.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM metrics and their assignment to one of five segments."""
    return with_segments(
        compute_rfm_metrics(
            get_identified_customer_orders(open_tables(spark, data_dir))
        )
    )
