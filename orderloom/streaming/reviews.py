"""Track the latest review for each order, handling late and out-of-order data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.plans.silver import select_dated_scores
from orderloom.streaming.job import StreamJob

_LATEST_REVIEW_SQL = """
    SELECT order_id, winner.review_score, winner.review_creation_date, review_rows
    FROM (
        SELECT order_id, max(struct(review_creation_date, review_score)) AS winner, sum(review_rows) AS review_rows
        FROM {rows} GROUP BY order_id
    )
"""


class LatestReview(StreamJob):
    """Tracks each order's review row count and latest review score and date, using the silver layer's precedence."""

    name = "latest_review"

    def changes(self) -> DataFrame:
        return select_dated_scores(self.arriving("raw_reviews")).withColumn(
            "review_rows", F.lit(1)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.merge_and_publish(batch_df, batch_id, _LATEST_REVIEW_SQL)
