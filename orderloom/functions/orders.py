"""Order and review predicates shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses of orders that will never be delivered.
CANCELED_STATUSES = ("canceled", "unavailable")

REVIEW_SCORE_RANGE = (1, 5)
LOW_SCORE_THRESHOLD = 2


def is_canceled_order() -> Column:
    """Return whether the order is canceled or unavailable; false if the status is null."""
    return F.coalesce(F.col("order_status").isin(*CANCELED_STATUSES), F.lit(False))


def is_low_score() -> Column:
    """Return whether the review score is at most ``LOW_SCORE_THRESHOLD``; null if the score is null."""
    return F.col("review_score") <= LOW_SCORE_THRESHOLD


def has_valid_score() -> Column:
    """Return whether the review score is within ``REVIEW_SCORE_RANGE``."""
    return F.col("review_score").between(*REVIEW_SCORE_RANGE)
