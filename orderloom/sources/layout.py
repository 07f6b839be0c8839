"""Physical table layout (partitioning, bucketing and sorting), which determines what data readers can skip."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.frames import column, get_shuffle_partitions

# Each task writes one partially filled file, so give it enough rows for several files.
_FILES_PER_TASK = 4
# A point lookup in a sorted Parquet file reads one page, so keep pages small.
_ROWS_PER_PAGE = 256


@dataclass(frozen=True)
class Layout:
    """Optional partitioning on ``partition_by``, plus either bucketing or range sorting (neither by default)."""

    partition_by: str | None = None
    key: str | None = None
    buckets: int | None = None
    rows_per_file: int | None = None
    tasks: int = 1

    @classmethod
    def bucketed(cls, spark: SparkSession, key: str) -> "Layout":
        """Create a layout with one bucket per shuffle partition, for a table with one row per key.

        Rows just aggregated by the key are written without another shuffle. Joins on the key do not reshuffle them,
        and filters on a few keys read only the matching buckets.
        """
        return cls(key=key, buckets=get_shuffle_partitions(spark))

    @classmethod
    def sorted(
        cls, key: str, rows_per_file: int, partition_by: str | None = None
    ) -> "Layout":
        """Create a layout where each file holds one key range of at most ``rows_per_file`` rows, sorted nulls first."""
        if rows_per_file < 1:
            raise ValueError("A file has to hold at least one row.")
        return cls(partition_by, key, rows_per_file=rows_per_file)

    def sized_for(self, spark: SparkSession, row_count: int) -> "Layout":
        """Return a copy of this sorted layout with the task count sized to fill its files from ``row_count`` rows."""
        num_tasks = row_count // (_FILES_PER_TASK * self.rows_per_file)
        return replace(
            self, tasks=max(1, min(num_tasks, get_shuffle_partitions(spark)))
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition the DataFrame for writing, if the layout requires it."""
        if self.buckets:
            return df.repartition(self.buckets, self.key)
        if not self.rows_per_file:
            return df
        # Salt the rows so that a range boundary can fall within a hot key, or even between duplicate rows.
        salted_df = df.withColumn(
            "_tie", F.hash(F.spark_partition_id(), *map(column, df.columns))
        )
        return salted_df.repartitionByRange(self.tasks, *self._order(), "_tie").drop(
            "_tie"
        )

    def writer(self, repartitioned_df: DataFrame) -> DataFrameWriter:
        """Configure a writer for a DataFrame returned by :meth:`deal`."""
        if self.buckets:
            writer = repartitioned_df.write.bucketBy(self.buckets, self.key).sortBy(
                self.key
            )
        elif self.rows_per_file:
            # Key ranges overlap across partitions, so use Bloom filters to skip files that do not contain a key.
            data_skipping_options = {
                "parquet.page.row.count.limit": _ROWS_PER_PAGE,
                f"parquet.bloom.filter.enabled#{self.key}": bool(self.partition_by),
                "parquet.bloom.filter.adaptive.enabled": True,
            }
            writer = repartitioned_df.sortWithinPartitions(*self._order()).write
            writer = writer.options(
                maxRecordsPerFile=self.rows_per_file, **data_skipping_options
            )
        else:
            writer = repartitioned_df.write
        return writer.partitionBy(self.partition_by) if self.partition_by else writer

    def as_sql(self) -> str:
        """Return the DDL clauses for this layout's partitioning and bucketing."""
        partition_clause = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        bucket_clause = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS"
        return (
            f"{partition_clause} {bucket_clause}" if self.buckets else partition_clause
        )

    def _order(self) -> list[str]:
        return [name for name in (self.partition_by, self.key) if name]
