"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from casemart.llm.words import SLICE_BYTES

RANDOM_HASH_RANGE = 1 << 62

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``SLICE_BYTES``, unless the session already sets a limit.

    Spark's default is roughly 20 times larger, and each task holds several copies of a batch
    outside the executor heap. The setting does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        # A batch includes the row that exceeds the limit, so leave headroom for that row.
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES * 7 // 8)


def sanitize_text(column: Column | str = "text") -> Column:
    """Make text safe for Python by replacing invalid UTF-8 and converting null to an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def seeded_random_hash(seed: int, *keys: Column | str) -> Column:
    """Return a uniform hash in [0, :data:`RANDOM_HASH_RANGE`) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 2)


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``columns``, avoiding name collisions."""
    extra_cols = (column.alias(name) for name, column in columns.items())
    return rows.select(struct("*").alias("row"), *extra_cols)


def unpack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct from :func:`pack_rows`, adding or overwriting ``columns``."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")
