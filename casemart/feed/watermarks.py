"""Per-year load watermarks and filters for incremental extraction."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, when

from casemart.feed.documents import parse_layer_metadata
from casemart.functions.times import floor_to_multiple, from_epoch_millis
from casemart.storage.scratch import materialize


def with_watermark(df: DataFrame, load_log_df: DataFrame) -> DataFrame:
    """Add the ``watermark`` and corresponding ``cutoff`` timestamp for each row's ``feed_year``.

    The watermark is the latest source edit time loaded so far, in epoch milliseconds, or 0 before
    a year's first load. The service accepts whole seconds, so the cutoff is rounded down: a record
    may be read twice, which is safe because the upsert is idempotent, but none is missed.
    """
    watermarks_df = load_log_df.groupBy("feed_year").agg(
        floor(F.max("data_last_edit_date")).cast("bigint").alias("watermark")
    )
    joined_df = df.join(
        materialize(watermarks_df, "marks"), "feed_year", "left"
    ).fillna({"watermark": 0})
    return joined_df.withColumn(
        "cutoff", from_epoch_millis(floor_to_multiple(col("watermark"), 1000))
    )


def is_after_cutoff(timestamp: Column) -> Column:
    """Return whether a timestamp is non-null and strictly after the row's ``cutoff``."""
    return coalesce(timestamp > col("cutoff"), lit(False))


def is_in_delta(get_column: Callable[[str], Column] = col) -> Column:
    """Return whether a record (read via ``get_column``) was opened or updated after the cutoff."""
    return is_after_cutoff(get_column("last_update_datetime")) | is_after_cutoff(
        get_column("open_datetime")
    )


def get_year_load_states(
    layers_df: DataFrame, load_log_df: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Return the ``needs_load`` flag and extraction ``cutoff`` for each year (all by default)."""
    selected_layers_df = (
        layers_df
        if years is None
        else layers_df.where(col("feed_year").isin(list(years)))
    )
    return with_watermark(
        parse_layer_metadata(selected_layers_df), load_log_df
    ).selectExpr(
        "feed_year",
        "max_record_cnt",
        "data_last_edit_date",
        "watermark",
        "cutoff",
        "cast(cutoff as string) as cutoff_text",
        "coalesce(data_last_edit_date > watermark, false) as needs_load",
    )


def filter_delta_records(records_df: DataFrame, load_log_df: DataFrame) -> DataFrame:
    """Return records newer than their year's cutoff, with ``change_kind`` 'opened' or 'updated'."""
    change_kind = when(is_after_cutoff(col("open_datetime")), "opened").otherwise(
        "updated"
    )
    delta_df = with_watermark(records_df, load_log_df).where(is_in_delta())
    return delta_df.select(*records_df.columns, change_kind.alias("change_kind"))
