"""Incremental merge-on-read updates that leave a table's base files unchanged.

Each batch writes its new rows and the keys they replace under the table's directory. The table name then resolves to
a view of all rows except those whose key is superseded by a later batch. Replacing the table in any way clears its
increments, and a table is compacted once enough of them accumulate.
"""

import math

from pyspark.sql import DataFrame

from orderloom.concurrency import run_concurrently
from orderloom.operators.frames import quoted
from orderloom.sources import filesystem
from orderloom.sources.warehouse import BASE_ROWS_PLACEHOLDER, Warehouse

# The leading underscore makes Spark skip this directory when reading the table's base files.
INCREMENTS_DIR = "_increments"
MARKERS = "batch_markers"

# Compact a table once its increments reach both this batch count and this fraction of its total bytes. This bounds
# write amplification regardless of table size.
MIN_BATCHES_TO_COMPACT = 8
MIN_FRACTION_TO_COMPACT = 0.1
_BYTES_PER_FILE = 128 << 20


class Batch:
    """Staged changes to warehouse tables, at most one per table, that are invisible to readers until :meth:`commit`.

    A batch that fails before committing has no effect on any table, because its ID is never reused. A batch that
    fails during the commit is completed by the next batch. Concurrent writers are not supported.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        started_ids = self._marked("started")
        self._committed = self._marked("committed")
        for batch_id in sorted(self._committed - self._marked("published")):
            self._publish(batch_id)
        self._number = max(started_ids, default=0) + 1
        self._mark("started", self._number)
        self._before: dict[str, DataFrame] = {}
        self._after: dict[str, DataFrame] = {}
        # Appended rows or replaced keys, by table name.
        self.changed: dict[str, DataFrame] = {}
        # Rows written by this batch, by table name.
        self.written: dict[str, DataFrame] = {}

    def before(self, table: str) -> DataFrame:
        """Return the table without this batch's changes."""
        if table not in self._before:
            self._before[table] = self._warehouse.attach(table)
        return self._before[table]

    def after(self, table: str) -> DataFrame:
        """Return the table with this batch's staged changes applied."""
        if table not in self.changed:
            return self.before(table)
        if table not in self._after:
            self._after[table] = self._warehouse.preview(
                table, self._query(table, {*self._committed, self._number})
            )
        return self._after[table]

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to a table, creating it if needed. The table's columns are cast to the types in ``rows``."""
        if self._warehouse.entry(table) is None:
            self._warehouse.replace(table, rows.limit(0))
        self.changed[table] = self.written[table] = self._write(table, "rows", rows)

    def replace(self, table: str, keys: DataFrame, rows: DataFrame) -> None:
        """Replace all rows matching ``keys`` with ``rows``. Key matching is null-safe."""
        self.written[table] = self._write(table, "rows", rows)
        self.changed[table] = self._write(table, "keys", keys)

    def commit(self) -> None:
        """Commit the staged changes, publish the updated views and compact tables where needed."""
        self._mark("committed", self._number)
        self._committed.add(self._number)
        self._publish(self._number)
        run_concurrently(self._spark, self.changed, self._absorb_if_due)

    def _write(self, table: str, subdir: str, rows: DataFrame) -> DataFrame:
        table_format = self._format(table)
        path = f"{self._warehouse.files(table)}/{INCREMENTS_DIR}/{subdir}/_batch={self._number}"
        rows.write.save(path, table_format)
        return self._spark.read.load(path, table_format, rows.schema)

    def _publish(self, batch_id: int) -> None:
        def publish_table(table: str) -> None:
            # The table may have been replaced since this batch was written.
            if self._warehouse.entry(table).table_format and batch_id in self._batches(
                table, "rows"
            ):
                self._warehouse.publish_view(table, self._query(table, self._committed))

        paths = filesystem.glob_paths(
            self._spark,
            self._warehouse.location,
            f"*/*/{INCREMENTS_DIR}/rows/_batch={batch_id}",
        )
        run_concurrently(
            self._spark, {path.partition("/")[0] for path in paths}, publish_table
        )
        self._mark("published", batch_id)

    def _absorb_if_due(self, table: str) -> None:
        if len(self._batches(table, "rows")) < MIN_BATCHES_TO_COMPACT:
            return
        folder = self._warehouse.files(table)
        increment_bytes, total_bytes = (
            filesystem.size_in_bytes(self._spark, path)
            for path in (f"{folder}/{INCREMENTS_DIR}", folder)
        )
        if increment_bytes >= MIN_FRACTION_TO_COMPACT * total_bytes:
            # Each small file is read by its own task, so coalesce to avoid writing them back as small files.
            self._warehouse.rewrite(
                table,
                self._warehouse.table(table).coalesce(
                    math.ceil(total_bytes / _BYTES_PER_FILE)
                ),
            )

    def _query(self, table: str, batch_ids: set[int]) -> str:
        table_format = self._format(table)
        folder = f"{self._warehouse.files(table)}/{INCREMENTS_DIR}"
        exclusions = "".join(
            f" AND _batch != {batch_id}"
            for batch_id in sorted(self._batches(table, "rows") - batch_ids)
        )
        batch_filter = f"_batch <= {max(batch_ids)}{exclusions}"

        def build_increment_query(subdir: str) -> tuple[str, list[tuple[str, str]]]:
            query = f"SELECT * FROM {table_format}.{quoted(f'{folder}/{subdir}')} WHERE {batch_filter}"
            return query, [
                (quoted(column), data_type)
                for column, data_type in self._spark.sql(query).drop("_batch").dtypes
            ]

        rows_sql, columns = build_increment_query("rows")
        cast_exprs = ", ".join(
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in columns
        )
        versions_sql = f"SELECT {cast_exprs}, 0 AS _batch FROM {BASE_ROWS_PLACEHOLDER} UNION ALL {rows_sql}"
        query = f"SELECT {', '.join(f'version.{column}' for column, _ in columns)} FROM ({versions_sql}) AS version"
        if batch_ids.isdisjoint(self._batches(table, "keys")):
            return query
        keys_sql, key_columns = build_increment_query("keys")
        join_condition = " AND ".join(
            f"version.{column} <=> later.{column}" for column, _ in key_columns
        )
        return f"{query} LEFT ANTI JOIN ({keys_sql}) AS later ON {join_condition} AND version._batch < later._batch"

    def _batches(self, table: str, subdir: str) -> set[int]:
        """Return the IDs of all batches written to a table since it was last replaced, including uncommitted ones."""
        folders = filesystem.glob_paths(
            self._spark,
            f"{self._warehouse.files(table)}/{INCREMENTS_DIR}/{subdir}",
            "_batch=*",
        )
        return {int(folder.partition("=")[2]) for folder in folders}

    def _format(self, table: str) -> str:
        if table_format := self._warehouse.entry(table).table_format:
            return table_format
        raise ValueError(
            f"{table} is kept current by another job. Refresh the warehouse before adding batches to it."
        )

    def _mark(self, state: str, batch_id: int) -> None:
        filesystem.write_text(
            self._spark, f"{self._warehouse.path(MARKERS)}/{state}_{batch_id}"
        )

    def _marked(self, state: str) -> set[int]:
        markers = filesystem.glob_paths(
            self._spark, self._warehouse.path(MARKERS), f"{state}_*"
        )
        return {int(marker.rpartition("_")[2]) for marker in markers}
