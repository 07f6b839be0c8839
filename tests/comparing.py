"""Helpers for comparing results with each other or with DuckDB reference queries over the same raw tables."""

import contextlib
import io
import math
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderloom.definitions import with_definitions
from orderloom.sources.raw import COLUMNS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in COLUMNS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def fetch_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may use the library's SQL definitions and return its rows as tuples."""
    return _to_tuples(run_sql(data_dir, with_definitions(query)))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that rows match in any order, tolerating floating-point error caused by summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the final plan if the DataFrame has been collected."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


class FileScan(NamedTuple):
    """Metrics for one file scan. ``table`` is None if the files do not belong to a warehouse table."""

    table: str | None
    files: int
    rows: int


@contextlib.contextmanager
def recorded_scans(spark: SparkSession) -> Iterator[list[FileScan]]:
    """Yield a list that is populated on exit with Spark's file scan metrics for all queries run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    bus = spark.sparkContext._jsc.sc().listenerBus()

    def get_last_execution_id() -> int:
        bus.waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    scans, baseline_id = [], get_last_execution_id()
    yield scans
    for execution_id in range(baseline_id + 1, get_last_execution_id() + 1):
        graph = status_store.planGraph(execution_id).makeDotFile(
            status_store.executionMetrics(execution_id)
        )
        for node_name, metrics in re.findall(
            r"<b>(Scan [^<]*)</b>(.*?)\" tooltip", graph
        ):
            matches = (
                re.search(rf"number of {metric}: ([\d,]+)", metrics)
                for metric in ("files read", "output rows")
            )
            file_count, row_count = (
                int(match[1].replace(",", "")) if match else 0 for match in matches
            )
            table_match = re.search(r"_copies\.(\w+)_(?:blue|green)", node_name)
            scans += [
                FileScan(table_match and table_match[1], file_count, row_count)
            ] * (file_count > 0)


def get_shuffle_write_metric(df: DataFrame, unit: str = "Bytes") -> int:
    """Collect the DataFrame and return its final query's total shuffle write in ``Bytes`` or ``Records``."""
    df.collect()

    def sum_shuffle_writes(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_writes(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_writes(node.plan())
        written = (
            node.metrics().apply(f"shuffle{unit}Written").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return written + sum(
            sum_shuffle_writes(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_writes(df._jdf.queryExecution().executedPlan())


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: DataFrame | list) -> list[tuple]:
    def floats_last_sort_key(row: tuple):
        float_values = [value for value in row if isinstance(value, float)]
        return [
            repr(value) for value in row if not isinstance(value, float)
        ], float_values

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=floats_last_sort_key,
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right
