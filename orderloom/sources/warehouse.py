"""Tables in a catalog namespace that stay readable during overwrites, using blue/green swaps.

Each table has two directories (slots), blue and green. New data is written to the inactive slot, then published with a
single catalog command. Until the swap, or after a failure, readers see the old data, and in-flight queries on it can
finish. The table is exposed as a view over the active slot's backing table, because ``ALTER VIEW`` can change schema,
format and partitioning atomically, whereas ``ALTER TABLE ... SET LOCATION`` can change none of them.
"""

import hashlib
import json
import logging
import threading
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.catalog import Table

from orderloom.concurrency import run_concurrently
from orderloom.session import compression_options
from orderloom.sources import filesystem
from orderloom.sources.layout import Layout
from orderloom.sources.scratch import create_scratch_directory, with_row_count

log = logging.getLogger(__name__)

TABLE_SLOTS = ("blue", "green")
# Placeholder in a view's query for that view's own backing table.
BASE_ROWS_PLACEHOLDER = "{own_rows}"

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Written alternately, so a failed write leaves the other file intact.
_ENTRY_FILES = ("_entry_0.json", "_entry_1.json")
# Per-table locks, since concurrent builds may attach the same input table.
_LOCKS: dict[str, threading.RLock] = {}
# Write IDs from the current run. Only their directories may be deleted.
_OWN_WRITES: set[str] = set()

# Validates staged data before it is published, and raises to reject it.
Validator = Callable[[DataFrame], None]


@dataclass(frozen=True)
class CatalogEntry:
    """Catalog metadata for a backing table (``copy``), a ``view`` and its dependencies (``reads``), or both.

    Stored next to the data files so a session with an empty catalog can find them. The highest ``number`` is current.
    """

    table_format: str | None = None
    layout: Layout = Layout()
    load_id: str | None = None
    columns: str | None = None
    copy: str | None = None
    write_id: str | None = None
    view: str | None = None
    reads: Sequence[str] = ()
    number: int = 0
    version: str | None = None

    def comment(self) -> str:
        """Return the version marker, stored as the view's comment, that shows whether a catalog is up to date."""
        return f"{self.write_id} {self.version}"


class Warehouse:
    """A catalog namespace, created if missing, with one directory per table under ``location``.

    Tables are written in ``table_format``, falling back to the session's default format. Backing tables are
    external tables in the ``<namespace>_copies`` namespace. Each table supports only one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str,
        table_format: str | None = None,
    ):
        self.spark = spark
        self.namespace = namespace
        self.location = filesystem.qualify_path(spark, location)
        self._table_format = table_format
        for name in (namespace, f"{namespace}_copies"):
            spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {_quote_sql_literal(self.location)}"
            )

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Open the warehouse at ``location``, deriving its namespace from a hash of the path."""
        digest = hashlib.sha256(
            filesystem.qualify_path(spark, location).encode()
        ).hexdigest()
        return cls(spark, f"orderloom_{digest[:16]}", location)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse that lasts until the application exits, for jobs without an output location."""
        location = create_scratch_directory(spark, "warehouse")
        return cls(spark, location.rpartition("/")[2], location)

    def path(self, name: str) -> str:
        """Return the directory of a table or other output."""
        return f"{self.location}/{name}"

    def files(self, name: str) -> str:
        """Return the data directory of the table's active slot."""
        return self._folder(name, self._finished(name))

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.table(self._qualified(name))

    def table_names(self) -> list[str]:
        """List the tables in the namespace, excluding temporary views."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.namespace}").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def stored_format(self, name: str) -> str | None:
        """Return an attached table's file format from the catalog, or None for a view over other tables."""
        entry = self._finished(name)
        if not entry.table_format:
            return None
        return json.loads(
            self.spark.sql(
                f"DESCRIBE EXTENDED {self._copy(name, entry)} AS JSON"
            ).first()[0]
        )["provider"]

    def sql(self, text: str) -> DataFrame:
        """Run SQL, resolving unqualified table names in this warehouse's namespace."""
        previous = self.spark.sql("SHOW CURRENT NAMESPACE").first()
        self.spark.sql(f"USE {self.namespace}")
        try:
            return self.spark.sql(text)
        finally:
            self.spark.sql(f"USE `{previous.catalog}`.{previous.namespace}")

    def entry(self, name: str) -> CatalogEntry | None:
        """Read the table's latest metadata entry, or return None if it has never been published."""
        contents = (
            filesystem.read_text(self.spark, f"{self.path(name)}/{filename}")
            for filename in _ENTRY_FILES
        )
        # Each entry is a single line, so a missing newline indicates a truncated write.
        complete_entries = [
            json.loads(text) for text in contents if text.endswith("\n")
        ]
        latest = max(
            complete_entries, key=lambda fields: fields["number"], default=None
        )
        return latest and CatalogEntry(
            **latest | {"layout": Layout(**latest["layout"])}
        )

    def attach(self, name: str) -> DataFrame:
        """Register the table's latest version, from any writer, in this session's catalog and read it."""
        self._catch_up(name)
        return self.table(name)

    def attach_stored(self) -> list[str]:
        """Attach all published tables in the warehouse directory and return their names."""
        names = list_stored_tables(self.spark, self.location)
        run_concurrently(self.spark, names, self._catch_up)
        return names

    def replace(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout = Layout(),
        check: Validator | None = None,
        load_id: str | None = None,
    ) -> int:
        """Replace a table's data and schema, then log and return the row count observed during the write.

        ``rows`` may read from the target table. If the write fails or ``check`` rejects the result, the error
        propagates and the table is left unchanged.
        """
        return self._write(
            name, rows, CatalogEntry(self._format(), layout, load_id), check
        )

    def rewrite(
        self,
        name: str,
        rows: DataFrame,
        table_format: str | None = None,
        check: Validator | None = None,
        layout: Layout | None = None,
    ) -> None:
        """Replace an attached table with data derived from it, keeping its format and layout by default.

        Superseded files are deleted only if the current run wrote them. Files from earlier runs remain in place,
        unreferenced, until the table's next replacement overwrites them.
        """
        previous = self._finished(name)
        layout = layout or previous.layout
        if layout.rows_per_file:
            layout = layout.sized_for(self.spark, self.table(name).count())
        self._write(
            name,
            rows,
            CatalogEntry(
                table_format or previous.table_format or self._format(), layout
            ),
            check,
        )
        if previous.write_id in _OWN_WRITES:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._copy(name, previous)}")
            filesystem.delete_owned_directory(self.spark, self._folder(name, previous))
        elif previous.table_format:
            log.info(
                "%s: %s is no longer read",
                self._qualified(name),
                self._folder(name, previous),
            )

    def publish_view(self, name: str, query: str, reads: Sequence[str] = ()) -> None:
        """Publish a view that persists across sessions. The query references tables as ``{namespace}.table``.

        A view that reads ``BASE_ROWS_PLACEHOLDER`` keeps its existing data files and can be rewritten like a table.
        """
        current = (
            self._catch_up(name)
            if BASE_ROWS_PLACEHOLDER in query
            else self.entry(name) or CatalogEntry()
        )
        entry = (
            current
            if BASE_ROWS_PLACEHOLDER in query
            else CatalogEntry(copy=current.copy, number=current.number)
        )
        for dependency in reads:
            self._catch_up(dependency)
        self._publish(name, replace(entry, view=query, reads=reads))

    def preview(self, name: str, query: str) -> DataFrame:
        """Return the result that :meth:`publish_view` would expose, without publishing it."""
        return self.spark.sql(
            self._query(name, replace(self._catch_up(name), view=query))
        )

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table and read it back."""
        self.replace(name, rows)
        return self.table(name)

    def replace_all(
        self,
        builders: Mapping[str, Callable[[], DataFrame]],
        load_id: str | None = None,
        layouts: Mapping[str, Layout] | None = None,
        check: Callable[[str, DataFrame], None] | None = None,
    ) -> dict[str, int]:
        """Build and replace independent tables concurrently, and return their row counts.

        Tables last replaced with this ``load_id`` are skipped. ``check`` also receives the table name.
        """

        def replace_unless_loaded(name: str) -> int:
            if load_id and (entry := self.entry(name)) and entry.load_id == load_id:
                log.info("%s: kept from load %s", self._qualified(name), load_id)
                return self.attach(name).count()
            layout = (layouts or {}).get(name, Layout())
            return self.replace(
                name, builders[name](), layout, check and partial(check, name), load_id
            )

        return run_concurrently(self.spark, builders, replace_unless_loaded)

    def append_batch(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch as a ``_batch`` partition. Idempotent: a replay overwrites the same partition."""
        if self.entry(name):
            entry = self._catch_up(name)
        else:
            ddl = f"{rows.schema.toDDL()}, _batch INT"
            entry = CatalogEntry(
                self._format(),
                Layout("_batch"),
                columns=ddl,
                copy=TABLE_SLOTS[0],
                write_id=uuid.uuid4().hex,
            )
            self._declare_copy(name, entry)
        rows.write.save(
            f"{self._folder(name, entry)}/_batch={batch_id}",
            entry.table_format,
            "overwrite",
        )
        self.spark.sql(
            f"ALTER TABLE {self._copy(name, entry)} ADD IF NOT EXISTS PARTITION (_batch = {batch_id})"
        )
        self._publish(name, entry)

    def replace_partitions(
        self, name: str, rows: DataFrame, column: str, values: Collection[str | None]
    ) -> None:
        """Overwrite the partitions for ``values`` with ``rows``, in place and one at a time, leaving the rest intact.

        ``rows`` must be cheap to evaluate twice and must not read the target table. Listed partitions with no new
        rows are truncated.
        """
        entry = self._catch_up(name)
        target_df = self.table(name)
        data_dir = self._folder(name, entry)
        writer = rows.select(*target_df.columns).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(column).save(data_dir, entry.table_format, "overwrite")
        written_values = {row[0] for row in rows.select(column).distinct().collect()}
        for value in set(values) - written_values:
            empty_df = target_df.drop(column).filter(F.lit(False))
            empty_df.write.save(
                f"{data_dir}/{column}={value or _NULL_PARTITION}",
                entry.table_format,
                "overwrite",
            )
        self.spark.catalog.recoverPartitions(self._copy(name, entry))
        self._publish(name, entry)
        log.info("%s: replaced %d partitions", self._qualified(name), len(values))

    def _write(
        self, name: str, rows: DataFrame, entry: CatalogEntry, check: Validator | None
    ) -> int:
        current = self.entry(name) or CatalogEntry()
        if current.number and self._described(name):
            # A crash between the entry write and the catalog update leaves the view on the slot we overwrite next.
            self._catch_up(name)
        entry = replace(
            entry,
            columns=rows.schema.toDDL(),
            copy=next(slot for slot in TABLE_SLOTS if slot != current.copy),
            write_id=uuid.uuid4().hex,
            number=current.number,
        )
        observed_df, observation = with_row_count(entry.layout.deal(rows))
        writer = entry.layout.writer(observed_df).options(
            path=self._folder(name, entry), partitionOverwriteMode="static"
        )
        writer = writer.options(**compression_options(self.spark, entry.table_format))
        writer.saveAsTable(
            self._copy(name, entry), entry.table_format, mode="overwrite"
        )
        _OWN_WRITES.add(entry.write_id)
        if rows.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self._copy(name, entry))
        if check:
            check(self.spark.table(self._copy(name, entry)))
        self._publish(name, entry)
        row_count = observation.get["rows"]
        log.info("%s: %d rows", self._qualified(name), row_count)
        return row_count

    def _publish(self, name: str, entry: CatalogEntry) -> None:
        """Write the next metadata entry and update the view. Any backing table must already be registered."""
        entry = replace(entry, number=entry.number + 1, version=uuid.uuid4().hex)
        with self._lock(name):
            entry_path = f"{self.path(name)}/{_ENTRY_FILES[entry.number % 2]}"
            filesystem.write_text(
                self.spark, entry_path, json.dumps(asdict(entry)) + "\n"
            )
            self._turn(name, entry, self._described(name))

    def _catch_up(self, name: str) -> CatalogEntry:
        """Sync the catalog with the table's latest metadata entry and return that entry."""
        with self._lock(name):
            # Read the entry last so it is never older than the state of a shared catalog.
            catalog_table = self._described(name)
            entry = self._finished(name)
            catalog_version = (catalog_table and catalog_table.description) or ""
            if catalog_version != entry.comment():
                if entry.table_format and not catalog_version.startswith(
                    entry.write_id
                ):
                    self._declare_copy(name, entry)
                if entry.layout.partition_by:
                    self.spark.catalog.recoverPartitions(self._copy(name, entry))
            for dependency in entry.reads:
                self._catch_up(dependency)
            if catalog_version != entry.comment():
                self._turn(name, entry, catalog_table)
        return entry

    def _declare_copy(self, name: str, entry: CatalogEntry) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self._copy(name, entry)}")
        self.spark.sql(
            f"CREATE TABLE {self._copy(name, entry)} ({entry.columns}) USING {entry.table_format} "
            f"{entry.layout.as_sql()} LOCATION {_quote_sql_literal(self._folder(name, entry))}"
        )

    def _turn(
        self, name: str, entry: CatalogEntry, catalog_table: Table | None
    ) -> None:
        """Create or alter the view to match the entry. Spark rejects this if a table created elsewhere has the name."""
        qualified_name = self._qualified(name)
        query = self._query(name, entry)
        if catalog_table:
            self.spark.sql(f"ALTER VIEW {qualified_name} AS {query}")
            self.spark.sql(
                f"ALTER VIEW {qualified_name} SET TBLPROPERTIES ('comment' = '{entry.comment()}')"
            )
        else:
            self.spark.sql(
                f"CREATE VIEW {qualified_name} COMMENT '{entry.comment()}' AS {query}"
            )

    def _query(self, name: str, entry: CatalogEntry) -> str:
        query = entry.view or f"SELECT * FROM {BASE_ROWS_PLACEHOLDER}"
        return query.replace("{namespace}", self.namespace).replace(
            BASE_ROWS_PLACEHOLDER, self._copy(name, entry)
        )

    def _finished(self, name: str) -> CatalogEntry:
        if entry := self.entry(name):
            return entry
        raise FileNotFoundError(f"{self.path(name)} holds no finished table.")

    def _described(self, name: str) -> Table | None:
        catalog = self.spark.catalog
        qualified_name = self._qualified(name)
        return (
            catalog.getTable(qualified_name)
            if catalog.tableExists(qualified_name)
            else None
        )

    def _lock(self, name: str) -> threading.RLock:
        return _LOCKS.setdefault(self._qualified(name), threading.RLock())

    def _format(self) -> str:
        return self._table_format or self.spark.conf.get("spark.sql.sources.default")

    def _qualified(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def _copy(self, name: str, entry: CatalogEntry) -> str:
        return f"{self.namespace}_copies.{name}_{entry.copy}"

    def _folder(self, name: str, entry: CatalogEntry) -> str:
        return f"{self.path(name)}/{entry.copy}"


def list_stored_tables(spark: SparkSession, location: str) -> list[str]:
    """List the names of the published tables and views under ``location``."""
    return [
        path.partition("/")[0]
        for path in filesystem.glob_paths(spark, location, f"*/{_ENTRY_FILES[1]}")
    ]


def get_or_create_warehouse(
    spark: SparkSession, warehouse: Warehouse | None
) -> Warehouse:
    """Return the given warehouse, or create a temporary one."""
    return warehouse or Warehouse.temporary(spark)


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
