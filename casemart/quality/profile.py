"""Column profiling: the completeness, cardinality and skew of every request column."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode

from casemart.functions.times import open_year
from casemart.operators import skew
from casemart.operators.counts import union_all
from casemart.schemas import REQUEST_SCHEMA
from casemart.session import run_concurrently

# Strings that missing values become in conversions that do not preserve nulls.
PLACEHOLDERS = ["", "None", "nan"]

# Bounds memory: a task holds each distinct value it counts, and most ids and timestamps are unique.
CELLS_PER_TASK = 1_000_000


def profile_columns(requests: DataFrame) -> DataFrame:
    """Compute exact profile counts per opening year and column.

    Columns of the same data type are unpivoted and counted together, so values are compared without
    being cast to strings. The scans for each type read only the columns of that type.
    """
    data_types = dict.fromkeys(REQUEST_SCHEMA.values())
    row_count = requests.count()
    jobs = (
        partial(_compute_value_frequencies, requests, row_count, data_type)
        for data_type in data_types
    )
    frequencies = union_all(run_concurrently(requests.sparkSession, *jobs))
    return frequencies.groupBy("open_year", "column_name").agg(
        expr("sum(count) as row_count"),
        expr("sum(if(is_null, count, 0)) as null_count"),
        expr("count_if(not is_null) as distinct_count"),
        expr("max(if(is_null, 0, count)) as top_count"),
        expr("sum(if(is_placeholder, count, 0)) as placeholder_count"),
    )


def _compute_value_frequencies(
    requests: DataFrame, row_count: int, kind: str
) -> DataFrame:
    """Count each value in each column of data type ``kind``, per opening year."""
    columns = [name for name in REQUEST_SCHEMA if REQUEST_SCHEMA[name] == kind]
    value = col("value")
    is_placeholder = value.isin(PLACEHOLDERS) if kind == "string" else lit(False)
    cells = requests.select(
        open_year(), posexplode(array(*columns)).alias("number", "value")
    )
    return _count_cell_values(cells, row_count * len(columns)).select(
        "open_year",
        lit(columns)[col("number")].alias("column_name"),
        value.isNull().alias("is_null"),
        is_placeholder.alias("is_placeholder"),
        "count",
    )


def _count_cell_values(cells: DataFrame, cell_count: int) -> DataFrame:
    """Count the occurrences of each distinct cell, keeping task size bounded as the table grows.

    The few hot keys are pre-aggregated in their input partitions. The rest are repartitioned first,
    based on ``cell_count`` rather than on file sizes or the session's shuffle partition setting.
    """
    key_columns = ["number", "value"]
    is_hot = skew.is_hot_key(
        key_columns, skew.find_hot_keys(cells.select(*key_columns))
    )
    parallelism = cells.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(cell_count / CELLS_PER_TASK), parallelism)
    subsets = cells.where(is_hot), cells.where(~is_hot).repartition(
        num_partitions, *cells.columns
    )
    return union_all(subset.groupBy(*cells.columns).count() for subset in subsets)
