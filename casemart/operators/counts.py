"""Combine and compare count tables. Keys are matched by grouping, so matching is null-safe."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr, lit

from casemart.functions.keys import checksum


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more tables with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)


def sum_counts_by_key(
    key_cols: Sequence[str], count: str, **tables: DataFrame
) -> DataFrame:
    """Sum ``count`` by key into one column per named table, with 0 where a table lacks the key."""
    tagged_df = union_all(
        df.select(*key_cols, count, lit(name).alias("side"))
        for name, df in tables.items()
    )
    return tagged_df.groupBy(*key_cols).agg(
        *(expr(f"sum(if(side = '{name}', {count}, 0L)) as {name}") for name in tables)
    )


def cross_join_calendar(
    df: DataFrame, calendar: DataFrame, period_col: str
) -> DataFrame:
    """Cross join ``df`` with the periods in ``calendar``, a single-row query returning an array."""
    return df.withColumn(period_col, calendar.scalar()).withColumn(
        period_col, explode(period_col)
    )


def fill_missing_counts(counts: DataFrame, grid: DataFrame) -> DataFrame:
    """Sum ``counts`` by the columns of ``grid``, zero-filling grid rows that have no counts."""
    measure_cols = [name for name in counts.columns if name not in grid.columns]
    return (
        counts.unionByName(grid, allowMissingColumns=True)
        .groupBy(*grid.columns)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in measure_cols))
    )


def compute_table_checksum(df: DataFrame) -> DataFrame:
    """Return a single row with the ``row_count`` and an order-independent ``checksum`` of all rows."""
    return df.select(checksum(*df.columns).alias("row")).selectExpr(
        "count(*) as row_count",
        "array(count(*), bit_xor(row), sum(shiftright(row, 44))) as checksum",
    )


def find_changed_keys(
    before_df: DataFrame, after_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows were inserted, deleted or updated between two table snapshots."""
    row_checksum = checksum(*before_df.columns).alias("content")
    signed_checksums = union_all(
        df.select(*key_cols, row_checksum, lit(sign).alias("sign"))
        for sign, df in ((-1, before_df), (1, after_df))
    )
    is_changed = expr("bit_xor(content) != 0 or sum(sign) != 0 as is_changed")
    return (
        signed_checksums.groupBy(*key_cols)
        .agg(is_changed)
        .where("is_changed")
        .select(*key_cols)
    )
