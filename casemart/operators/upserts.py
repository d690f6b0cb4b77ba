"""Key-based merge operators with SQL MERGE semantics: null keys never match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from casemart.storage.scratch import materialize


def upsert(
    target: DataFrame, source: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Replace matching ``target`` rows with ``source`` rows and insert the unmatched ones."""
    return target.join(source, list(key_columns), "left_anti").unionByName(source)


def materialize_distinct_keys(
    batch: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Materialize a batch's distinct keys so Spark has size statistics for :func:`filter_by_keys`."""
    return materialize(batch.select(*key_columns).distinct(), "keys")


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of a large table that match a row of ``keys``."""
    return table.join(keys, keys.columns, "left_semi")


def filter_new_rows(
    table: DataFrame, batch: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows of a materialized batch whose key is not in a large table.

    Keys must be unique in both inputs. An anti join can't broadcast its left side, so it would
    shuffle the table however small the batch is. To avoid this, the table is first filtered to the
    batch's keys.
    """
    return batch.join(
        filter_by_keys(table, batch.select(*key_columns)),
        list(key_columns),
        "left_anti",
    )
