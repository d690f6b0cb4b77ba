"""Gap-based sessionization of events, with distinct member counts.

Time is bucketed into periods as long as the inactivity gap, so events in the same period always
share a session. Events are pre-aggregated per period before any window function runs, so window
partition size depends on the time range rather than the group's event volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, when

from casemart.functions.times import floor_to_multiple


def sessionize(
    events: DataFrame, group_cols: Sequence[str], time_col: str, gap: int, member: str
) -> DataFrame:
    """Return each session's group, ``first`` and ``last`` time, and count of distinct ``members``.

    ``time_col`` must hold integers. An event ``gap`` or more after the previous one starts a session.
    """
    time_range_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]
    member_periods = (
        events.withColumns({"first": col(time_col), "last": col(time_col)})
        .groupBy(
            *group_cols, member, floor_to_multiple(col(time_col), gap).alias("period")
        )
        .agg(*time_range_aggs)
    )
    # Tracking each member's previous period turns the distinct count into a sum of first occurrences.
    previous_period = lag("period").over(
        Window.partitionBy(*group_cols, member).orderBy("period")
    )
    period_counts = (
        member_periods.withColumn("seen_before", previous_period)
        .groupBy(*group_cols, "period", "seen_before")
        .agg(*time_range_aggs, count("*").alias("members"))
    )

    group_window = Window.partitionBy(*group_cols).orderBy("first", "seen_before")
    previous_event_time = F.max("last").over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = previous_event_time.isNull() | (
        col("first") - previous_event_time >= gap
    )
    is_new_member = col("seen_before").isNull() | (col("seen_before") < col("session"))
    return (
        period_counts.withColumn("session", when(is_session_start, col("period")))
        .withColumn("session", F.max("session").over(group_window))
        .groupBy(*group_cols, "session")
        .agg(
            *time_range_aggs,
            F.sum(when(is_new_member, col("members"))).alias("members")
        )
        .drop("session")
    )
