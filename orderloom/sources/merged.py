"""A keyed merge-on-read table on plain Parquet that applies changes without rewriting unaffected rows.

Parquet does not support in-place updates, so each batch is stored as a run of changed rows, and readers merge the runs
into one row per key. Runs of similar size are compacted as they accumulate, which keeps the run count logarithmic. A
large initial load is rewritten only once the changes reach half its size.
"""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources import filesystem
from orderloom.sources.scratch import with_row_count

_MIN_RUNS_TO_COMPACT = 4


class _Run(NamedTuple):
    folder: str
    first_batch: int
    last_batch: int
    row_count: int


class MergedTable:
    """A keyed table stored as immutable Parquet runs that are merged on read.

    ``reducer`` must return one row per key, preserve the columns and be safe to reapply to its own output.

    Each run is written to a new directory and becomes visible only once a commit marker records its batch range. A
    failed write therefore leaves the table unchanged and never affects readers. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, reducer: Callable[[DataFrame], DataFrame]
    ):
        self._spark = spark
        self._path = path
        self._fold = reducer

    def is_empty(self) -> bool:
        """Return True if no batch has been committed yet."""
        return not self._live_runs()

    def read(self) -> DataFrame:
        """Return the merged table with one row per key."""
        runs = self._live_runs()
        return self._scan(runs) if len(runs) == 1 else self._fold(self._scan(runs))

    def read_unfolded(self) -> DataFrame:
        """Return the unmerged rows, which may have duplicate keys. Cheaper than :meth:`read` for key existence checks."""
        return self._scan(self._live_runs())

    def unfolded_sql(self) -> str:
        """Return :meth:`read_unfolded` as a SQL subquery for a view. It lists the current runs, so it is a snapshot."""
        return self._sql(self._live_runs())

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``, which must already be unique by key."""
        self._write(rows, 0, _next_batch_id(self._live_runs()))

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> bool:
        """Merge a batch of changes. If ``batch_id`` was already merged, return False without reading the batch."""
        runs = self._live_runs()
        batch_id = _next_batch_id(runs) if batch_id is None else batch_id
        if batch_id < _next_batch_id(runs):
            return False
        runs.append(self._write(self._fold(changes), batch_id, batch_id))
        runs_to_compact = _select_runs_to_compact(runs)
        if len(runs_to_compact) >= _MIN_RUNS_TO_COMPACT:
            self._write(
                self._fold(self._scan(runs_to_compact)),
                runs_to_compact[0].first_batch,
                batch_id,
            )
        return True

    def rewrite(self, changes: DataFrame, batch_id: int) -> bool:
        """Like :meth:`merge`, but rewrite the table as a single run so the reducer can also drop keys. For small tables."""
        runs = self._live_runs()
        if batch_id < _next_batch_id(runs):
            return False
        self._write(
            self._fold(changes.unionByName(self._scan(runs)) if runs else changes),
            0,
            batch_id,
        )
        return True

    def _live_runs(self) -> list[_Run]:
        """Return the committed runs that have not been superseded by another run, oldest first."""
        committed_runs = []
        for marker in filesystem.glob_paths(
            self._spark, self._path, "run_*/_batches_*"
        ):
            folder, marker_name = marker.split("/")
            committed_runs.append(_Run(folder, *map(int, marker_name.split("_")[2:])))
        live_runs: list[_Run] = []
        for run in sorted(
            committed_runs, key=lambda run: (run.first_batch, -run.last_batch)
        ):
            if not live_runs or run.first_batch > live_runs[-1].last_batch:
                live_runs.append(run)
        return live_runs

    def _scan(self, runs: list[_Run]) -> DataFrame:
        return self._spark.sql(self._sql(runs))

    def _sql(self, runs: list[_Run]) -> str:
        if not runs:
            raise FileNotFoundError(f"No batch has been stored in {self._path} yet.")
        escaped_path = self._path.replace("`", "``")
        return (
            "("
            + " UNION ALL ".join(
                f"SELECT * FROM parquet.`{escaped_path}/{run.folder}`" for run in runs
            )
            + ")"
        )

    def _write(self, rows: DataFrame, first_batch: int, last_batch: int) -> _Run:
        folder = f"run_{uuid.uuid4().hex}"
        observed_df, observation = with_row_count(rows)
        observed_df.write.parquet(f"{self._path}/{folder}")
        run = _Run(folder, first_batch, last_batch, observation.get["rows"])
        filesystem.write_text(
            self._spark,
            f"{self._path}/{folder}/_batches_{first_batch}_{last_batch}_{run.row_count}",
        )
        return run


def make_sql_reducer(query: str) -> Callable[[DataFrame], DataFrame]:
    """Build a reducer from a SQL query over ``{rows}``, so the same query can also define a view."""
    return lambda rows: rows.sparkSession.sql(query, rows=rows)


def _next_batch_id(runs: list[_Run]) -> int:
    return runs[-1].last_batch + 1 if runs else 0


def _select_runs_to_compact(runs: list[_Run]) -> list[_Run]:
    """Return the newest runs, stopping before the first run with more than twice the rows of all newer runs combined."""
    start = len(runs) - 1
    while start > 0 and runs[start - 1].row_count <= 2 * sum(
        run.row_count for run in runs[start:]
    ):
        start -= 1
    return runs[start:]
