"""Materialize intermediate results to shared storage so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.session import changed_settings, compression_options
from orderloom.sources import filesystem

# Upstream shuffle files are no longer needed once a result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_directory(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.match(r"local\b", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()


def create_scratch_directory(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the checkpoint directory that lasts until the application exits."""
    scratch_dir = f"{get_checkpoint_directory(spark)}/{prefix}_{uuid.uuid4().hex}"
    filesystem.create_temp_directory(spark, scratch_dir)
    return scratch_dir


def with_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation whose ``rows`` metric holds the row count after a write."""
    observation = Observation()
    return rows.observe(observation, F.count("*").alias("rows")), observation


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back. The files last until the application exits.

    This truncates the lineage like ``checkpoint()``. Parquet also enables downstream column pruning and gives
    the planner accurate size statistics for broadcast decisions.
    """
    return _stored(
        rows, f"{create_scratch_directory(rows.sparkSession, 'intermediate')}/rows"
    )


def materialize_counted(
    rows: DataFrame, materializer: Materializer = materialize
) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with its row count, without a second pass."""
    observed_df, observation = with_row_count(rows)
    return materializer(observed_df), observation.get["rows"]


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer for a job's intermediate results, and delete its files on exit.

    Results needed after the block must be saved with :func:`materialize` inside it.
    """
    with (
        filesystem.folder_for_block(
            spark, f"{get_checkpoint_directory(spark)}/steps_{uuid.uuid4().hex}"
        ) as temp_dir,
        changed_settings(spark, _SHUFFLE_CLEANUP_CONF),
    ):
        yield lambda rows: _stored(rows, f"{temp_dir}/{uuid.uuid4().hex}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**compression_options(rows.sparkSession, "parquet")).parquet(
        path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
