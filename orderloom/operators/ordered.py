"""Skew-resistant window functions: running sums and maxima, group totals and lag.

A window function sorts an entire group in one task. Here a skewed group is first range-partitioned into slices
by its sort order. The window runs within each slice, and one summary row per slice propagates the results
across slices. Other groups are not split and need only a regular window.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.operators.frames import get_shuffle_partitions
from orderloom.operators.joins import join_null_safe
from orderloom.sources.scratch import materialize, materialize_counted

# Session setting: groups with at most this many rows are never sliced.
MIN_SLICE_ROWS_SETTING = "spark.orderloom.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 100_000

_SLICES_PER_PARTITION = 4
_SAMPLED_ROWS_PER_SLICE = 200
_SLICE_COLUMN = "_slice"
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. Build one with :func:`build_ordered_groups`."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    is_sliced: bool

    def with_running_sum(self, name: str, value: Column) -> "OrderedGroups":
        """Add the sum of a non-null ``value`` from the group's first row through the current row."""
        return self.with_running_sums({name: value})

    def with_running_sums(self, values: Mapping[str, Column]) -> "OrderedGroups":
        """Add several running sums at the cost of one."""
        local_sums = {
            name: F.sum(value).over(self._so_far()) for name, value in values.items()
        }
        if not self.is_sliced:
            return replace(self, rows=self.rows.withColumns(local_sums))

        def sum_preceding_slices(summary: Column, window: WindowSpec) -> Column:
            return F.struct(
                *(
                    F.sum(summary[name])
                    .over(window.rowsBetween(*_PRECEDING_ROWS_FRAME))
                    .alias(name)
                    for name in values
                )
            )

        df = self._carry(
            F.struct(*(F.sum(value).alias(name) for name, value in values.items())),
            sum_preceding_slices,
        )
        running_sums = {
            name: local + F.coalesce(F.col("_carried")[name], F.lit(0))
            for name, local in local_sums.items()
        }
        return replace(self, rows=df.withColumns(running_sums).drop("_carried"))

    def with_running_max(self, name: str, value: Column) -> "OrderedGroups":
        """Add the maximum non-null ``value`` from the group's first row through the current row."""
        local_max = F.max(value).over(self._so_far())
        if not self.is_sliced:
            return self._with(self.rows, name, local_max)
        df = self._carry(
            F.max(value),
            lambda slice_max, window: F.max(slice_max).over(
                window.rowsBetween(*_PRECEDING_ROWS_FRAME)
            ),
        )
        return self._with(df, name, F.greatest(local_max, "_carried"))

    def with_total(self, name: str, value: Column) -> "OrderedGroups":
        """Add the sum of a non-null ``value`` over the whole group."""
        if not self.is_sliced:
            return self._with(self.rows, name, F.sum(value).over(self._window()))
        full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        df = self._carry(
            F.sum(value),
            lambda slice_sum, window: F.sum(slice_sum).over(
                window.rowsBetween(*full_frame)
            ),
        )
        return self._with(
            df, name, F.coalesce("_carried", F.sum(value).over(self._window()))
        )

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the previous row's ``value``, which must be non-null. The group's first row gets null."""
        local_lag = F.lag(value).over(self._window().orderBy(*self.order))
        if not self.is_sliced:
            return self._with(self.rows, name, local_lag)
        df = self._carry(
            F.max_by(value, F.struct(*self.order)),
            lambda last, window: F.lag(last).over(window),
        )
        return self._with(df, name, F.coalesce(local_lag, "_carried"))

    def to_frame(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self.rows.drop(_SLICE_COLUMN)

    def _so_far(self) -> WindowSpec:
        return (
            self._window()
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    def _window(self) -> WindowSpec:
        by_keys_only = self.keys and not self.is_sliced
        return (
            Window.partitionBy(*self.keys)
            if by_keys_only
            else Window.partitionBy(*self.keys, _SLICE_COLUMN)
        )

    def _carry(
        self, slice_agg: Column, window_fn: Callable[[Column, WindowSpec], Column]
    ) -> DataFrame:
        """Add ``_carried`` to the rows of sliced groups by applying ``window_fn`` to the per-slice aggregates."""
        slice_keys = [*self.keys, _SLICE_COLUMN]
        summary_df = (
            self.rows.filter(F.col(_SLICE_COLUMN) > 0)
            .groupBy(*slice_keys)
            .agg(slice_agg.alias("_summary"))
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carry_df = summary_df.select(
            *slice_keys, window_fn(F.col("_summary"), window).alias("_carried")
        )
        # Safe to broadcast: a few rows per shuffle partition, regardless of data size. See build_ordered_groups.
        return join_null_safe(self.rows, F.broadcast(carry_df), slice_keys, "left")

    def _with(self, df: DataFrame, name: str, value: Column) -> "OrderedGroups":
        return replace(self, rows=df.withColumn(name, value).drop("_carried"))


def build_ordered_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> OrderedGroups:
    """Prepare a DataFrame for window functions. ``order`` is ascending and must be unique within a group.

    Null keys form their own group. With no keys, all rows form one group. A slice holds about a quarter of an average
    shuffle partition or more, which limits the number of slices, and of sliced groups, to four per partition.
    """
    spark = df.sparkSession
    base_df, row_count = materialize_counted(df.withColumn(_SLICE_COLUMN, F.lit(0)))
    slice_size = max(
        int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))),
        row_count // (_SLICES_PER_PARTITION * get_shuffle_partitions(spark)),
    )
    if row_count <= slice_size:
        return OrderedGroups(base_df, keys, order, is_sliced=False)
    if not keys:
        return OrderedGroups(
            _assign_range_slices(base_df, order, row_count / slice_size),
            keys,
            order,
            is_sliced=True,
        )

    large_groups_df = materialize(_find_large_groups(base_df, keys, slice_size))
    slice_count = large_groups_df.agg(F.sum("_slices")).first()[0]
    if not slice_count:
        return OrderedGroups(base_df, keys, order, is_sliced=False)
    large_keys_df = F.broadcast(large_groups_df.select(*keys))
    sliced_df = _assign_range_slices(
        join_null_safe(base_df, large_keys_df, keys, "left_semi"),
        [*keys, *order],
        slice_count,
    )
    unsliced_df = join_null_safe(base_df, large_keys_df, keys, "left_anti")
    return OrderedGroups(
        unsliced_df.unionByName(sliced_df), keys, order, is_sliced=True
    )


def _find_large_groups(
    df: DataFrame, keys: Sequence[str], slice_size: int
) -> DataFrame:
    """Return the groups that exceed one slice, with their sizes in slices.

    The sizes are estimated from a sample. They only affect partitioning, never the result.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / slice_size)
    sizes_df = (
        df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction / slice_size).alias("_slices"))
    )
    return sizes_df.filter(F.col("_slices") > 1)


def _assign_range_slices(
    df: DataFrame, order: Sequence[Column | str], slice_count: float
) -> DataFrame:
    """Range-partition into slices numbered from 1. Materialized because Spark resamples bounds on every evaluation."""
    partitioned_df = df.repartitionByRange(math.ceil(slice_count), *order)
    return materialize(
        partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id() + 1)
    )
