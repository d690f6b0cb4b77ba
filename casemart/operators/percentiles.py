"""Exact percentiles of integer values, computed from a histogram instead of sorting all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def build_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Count the ``frequency`` of each value in each group."""
    return df.groupBy(*group_cols, value_col).agg(count("*").alias("frequency"))


def group_cumulative_frequencies(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str
) -> GroupedData:
    """Add cumulative frequencies to :func:`build_histogram` output and group it for :func:`percentile`.

    Null values are excluded. A task processes one row per distinct value in a group, regardless
    of how often the value occurs.
    """
    group_window = Window.partitionBy(*group_cols)
    return (
        histogram.where(col(value_col).isNotNull())
        .withColumns(
            {
                "_up_to": F.sum("frequency").over(group_window.orderBy(value_col)),
                "_total": F.sum("frequency").over(group_window),
            }
        )
        .groupBy(*group_cols)
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile: the value at ascending position ceil(n * percent / 100).

    Use as an aggregate over :func:`group_cumulative_frequencies`.
    """
    return F.min(when(_reaches_percentile(percent), col(value_col)))


def share_above_percentile(percent: int) -> Column:
    """Return the fraction of rows that exceed the :func:`percentile`.

    Use as an aggregate over :func:`group_cumulative_frequencies`.
    """
    return 1 - F.min(when(_reaches_percentile(percent), col("_up_to") / col("_total")))


def _reaches_percentile(percent: int) -> Column:
    return col("_up_to") * 100 >= col("_total") * percent
