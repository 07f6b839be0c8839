"""Point-in-time aggregation of each key's earlier events, for any number of observation times at once.

Joining each observation to all earlier events of its key would be quadratic for a hot key. Instead, both are unioned
into one timeline per key and aggregated with running sums. Long timelines are split into slices that run in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import column, union_by_name
from orderloom.operators.ordered import build_ordered_groups


def with_point_in_time_sums(
    spine_df: DataFrame, events_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Add to each row of ``spine_df`` the sums of the events with the same ``key`` and a strictly earlier ``time_col``.

    All other columns of ``events_df`` are summed, treating null as 0, and are 0 if no event matches. Null is treated
    as a regular key. Events with a null time are ignored, and spine rows with a null time sort before all events.
    """
    measure_cols = [name for name in events_df.columns if name not in (key, time_col)]
    totals = (F.sum(name).alias(name) for name in measure_cols)
    event_totals_df = (
        events_df.dropna(subset=time_col)
        .groupBy(key, time_col)
        .agg(*totals)
        .withColumn("_is_event", F.lit(True))
    )
    # Spine rows with equal times get the same sums in any order. The hash only lets a slice boundary fall between them.
    tagged_spine_df = spine_df.withColumns(
        {"_is_event": F.lit(False), "_tie": F.hash(*map(column, spine_df.columns))}
    )
    timeline = build_ordered_groups(
        union_by_name([tagged_spine_df, event_totals_df]),
        [key],
        [time_col, "_is_event", "_tie"],
    )
    cumulative_df = timeline.with_running_sums(
        {name: F.coalesce(name, F.lit(0)) for name in measure_cols}
    ).to_frame()
    return cumulative_df.filter(~F.col("_is_event")).drop("_is_event", "_tie")
