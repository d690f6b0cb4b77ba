"""Hot key detection and salted joins for skewed data.

Hot keys are detected by sampling and identified by hash. Both approximations affect only
partitioning: false negatives and false positives do not change the result.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

HOT_ROWS = 50_000
MAX_HOT_KEYS = 1000

# A broadcast hash table of this many narrow rows takes tens of megabytes.
BROADCAST_ROWS = 500_000

_SAMPLED_HOT_ROWS = 100
_MAX_SALTS = 4096


def find_hot_keys(keys: DataFrame) -> dict[int, float]:
    """Map the hash of each key with more than :data:`HOT_ROWS` rows to its estimated row count.

    Returns only the :data:`MAX_HOT_KEYS` most frequent keys; any other has under 0.1% of the rows.
    """
    sample_fraction = min(_SAMPLED_HOT_ROWS / HOT_ROWS, 1.0)
    counts = (
        keys.sample(sample_fraction, seed=0)
        .groupBy(xxhash64(*keys.columns).alias("key"))
        .count()
    )
    return heaviest(counts.select("key", col("count") / sample_fraction))


def heaviest(counts: DataFrame) -> dict[int, float]:
    """Return hot keys like :func:`find_hot_keys`, from precomputed (key hash, count) rows."""
    hot_counts = counts.toDF("key", "rows").where(col("rows") > HOT_ROWS)
    return dict(hot_counts.orderBy(desc("rows")).take(MAX_HOT_KEYS))


def is_hot_key(key: Sequence[str], hot_hashes: Iterable[int]) -> Column:
    """Return whether the hash of a row's ``key`` is in ``hot_hashes`` (see :func:`find_hot_keys`)."""
    return xxhash64(*key).isin(list(hot_hashes))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    sized_by: DataFrame | None = None,
    hot: Mapping[int, float] | None = None,
) -> DataFrame:
    """Inner or left join ``rows`` to a lookup table with few rows per key, salting hot keys.

    The salt comes from the source partition id, which spreads even exact duplicates and is stable
    across task retries. Only the lookup rows for hot keys are replicated. If ``rows`` is expensive
    to compute, pass ``sized_by`` to count keys there instead. If the hot keys are already known,
    pass ``hot`` to skip detection.
    """
    if hot is None:
        hot = find_hot_keys((rows if sized_by is None else sized_by).select(*key))
    if not hot:
        return rows.join(lookup_df, list(key), how)

    salt_counts = [
        min(math.ceil(4 * count / HOT_ROWS), _MAX_SALTS) for count in hot.values()
    ]
    hot_key_index = array_position(lit(list(hot)), xxhash64(*key)) - 1
    num_salts = when(is_hot_key(key, hot), lit(salt_counts)[hot_key_index]).otherwise(1)
    salted_df = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_lookup = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*key, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``rows`` to a materialized ``table`` with one bounded-width row per key.

    Uses a broadcast join if the table has at most :data:`BROADCAST_ROWS` rows, and falls back to
    :func:`salted_join` otherwise.
    """
    if table.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(table), list(key), how)
    return salted_join(rows, table, key, how)
