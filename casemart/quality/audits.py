"""Audits of the job outputs: the star schema, the data lake and the load log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    floor,
    lit,
    struct,
    try_divide,
    when,
)

from casemart.operators.counts import sum_counts_by_key, union_all

_SECONDS_PER_DAY = 86_400


def audit_star_integrity(
    staged: DataFrame, facts: DataFrame, **dimensions: tuple[DataFrame, Sequence[str]]
) -> DataFrame:
    """Count the staging rows and dimension rows that the fact table uses.

    Each dimension is passed as a ``(DataFrame, key columns)`` pair. ``broken_facts`` counts the
    facts whose foreign key does not match exactly one dimension row.
    """
    staging_audit = _count_rows_per_key(staged, facts, []).selectExpr(
        "'staging' as table_name",
        "zeroifnull(own) as row_count",
        "zeroifnull(facts) as used_rows",
        "0L as broken_facts",
    )
    dimension_audits = (
        _count_rows_per_key(dimension, facts, key_columns).selectExpr(
            f"'{name}' as table_name",
            "zeroifnull(sum(own)) as row_count",
            "zeroifnull(sum(own) filter (where facts > 0)) as used_rows",
            "zeroifnull(sum(facts) filter (where own != 1)) as broken_facts",
        )
        for name, (dimension, key_columns) in dimensions.items()
    )
    return union_all([staging_audit, *dimension_audits]).selectExpr(
        "table_name",
        "row_count",
        "used_rows",
        "row_count - used_rows as unused_rows",
        "broken_facts",
    )


def reconcile_lake_with_log(load_log: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """Compare each lake file's logged and actual row counts, with the result in ``outcome``."""
    logged_counts = load_log.groupBy("pq_path").agg(
        count("*").alias("log_rows"),
        F.max(struct("job_end", "record_cnt"))["record_cnt"].alias("logged_cnt"),
    )
    actual_counts = lake_rows.groupBy("pq_path").agg(count("*").alias("lake_rows"))
    outcome = (
        when(col("log_rows") == 0, "unlogged")
        .when(col("logged_cnt") == col("lake_rows"), "ok")
        .when(col("lake_rows") == 0, "lost")
        .otherwise("count_differs")
    )
    files = logged_counts.join(actual_counts, "pq_path", "full").fillna(
        0, ["log_rows", "lake_rows"]
    )
    return files.withColumn("outcome", outcome)


def summarize_daily_loads(load_log: DataFrame) -> DataFrame:
    """Summarize loads, records, runtime and the high watermark per feed year and UTC load date."""
    epoch_day = floor(floor("job_start").cast("bigint") / _SECONDS_PER_DAY).cast("int")
    daily_loads = (
        load_log.distinct()
        .groupBy("feed_year", date_from_unix_date(epoch_day).alias("load_date"))
        .agg(
            count("*").alias("loads"),
            F.sum("record_cnt").alias("records"),
            F.sum("job_runtime").alias("total_seconds"),
            F.max("job_runtime").alias("max_seconds"),
            floor(F.max("data_last_edit_date")).cast("bigint").alias("last_edit"),
        )
    )
    cumulative_window = Window.partitionBy("feed_year").orderBy("load_date")
    return daily_loads.withColumns(
        {
            "records_per_second": try_divide(
                "records", col("total_seconds").cast("double")
            ),
            "watermark": F.max("last_edit").over(cumulative_window),
        }
    ).drop("last_edit")


def _count_rows_per_key(
    df: DataFrame, facts: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    row_weight = lit(1)
    return sum_counts_by_key(
        key_columns,
        "one",
        own=df.withColumn("one", row_weight),
        facts=facts.withColumn("one", row_weight),
    )
