"""Reports on request categories, volume breakdowns and trends over time.

Each report first aggregates the requests in a single scan, so the input to its joins and window
functions is bounded by the size of the category map and the date range.

Reports that take ``counts_df`` accept either the output of :func:`count_monthly_requests` or the
monthly report stored in a warehouse.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    convert_timezone,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    grouping,
    hour,
    lag,
    lit,
    posexplode,
    rank,
    row_number,
    sequence,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from casemart.functions.times import open_year, integer_divide
from casemart.models.categories import standardize_names
from casemart.models.report import count_monthly_by_raw_names, count_by_raw_names
from casemart.operators.counts import (
    fill_missing_counts,
    cross_join_calendar,
    sum_counts_by_key,
)
from casemart.schemas import CATEGORY_NAME_COLUMNS
from casemart.storage.scratch import materialize

LOCAL_TIMEZONE = "America/Chicago"
HIERARCHY = CATEGORY_NAME_COLUMNS[:3]

_LEVEL_COLUMNS = dict(
    zip(["subject", "reason", "type", "title"], CATEGORY_NAME_COLUMNS)
)


def count_listed_requests(
    requests_df: DataFrame,
    category_map_df: DataFrame,
    name_cols: list[str],
    **group_exprs: Column,
) -> DataFrame:
    """Count requests in mapped categories by standardized ``name_cols`` and ``group_exprs``."""
    counts_df = count_by_raw_names(
        requests_df, *(column.alias(name) for name, column in group_exprs.items())
    )
    mapped_df = standardize_names(counts_df, category_map_df, listed_only=True)
    return mapped_df.groupBy(*name_cols, *group_exprs).agg(
        F.sum("rec_count").alias("rec_count")
    )


def count_monthly_requests(
    requests_df: DataFrame, category_map_df: DataFrame
) -> DataFrame:
    """Return the monthly report rows before they are aggregated across channels."""
    return standardize_names(
        count_monthly_by_raw_names(requests_df), category_map_df, listed_only=True
    )


def dated(requests_df: DataFrame) -> DataFrame:
    """Filter to requests with a non-null ``open_datetime``."""
    return requests_df.where("open_datetime is not null")


def count_names_per_level(
    counts_df: DataFrame, category_map_df: DataFrame
) -> DataFrame:
    """Count the distinct requested, mapped and unmapped names at each hierarchy level."""

    def unpivot_levels(categories_df: DataFrame) -> DataFrame:
        level_cols = [col(name).alias(level) for level, name in _LEVEL_COLUMNS.items()]
        names_df = categories_df.unpivot(
            [], level_cols, "category_level", "name"
        ).dropna()
        return names_df.withColumn("uses", lit(1))

    usage_df = sum_counts_by_key(
        ["category_level", "name"],
        "uses",
        requested=unpivot_levels(counts_df),
        listed=unpivot_levels(
            standardize_names(
                category_map_df.select(CATEGORY_NAME_COLUMNS), category_map_df
            )
        ),
    )
    level_counts_df = usage_df.groupBy("category_level").agg(
        expr("count_if(requested > 0) as name_count"),
        expr("count_if(listed > 0) as mapped_names"),
        expr("count_if(listed = 0) as unmapped_names"),
    )
    levels = explode(lit(list(_LEVEL_COLUMNS))).alias("category_level")
    return fill_missing_counts(
        level_counts_df, counts_df.sparkSession.range(1, numPartitions=1).select(levels)
    )


def compute_volume_breakdown(counts_df: DataFrame) -> DataFrame:
    """Roll up volume and shares by subject, reason and type. ``depth`` 0 is the grand total."""
    depth = col("depth")
    parent_path = F.slice(array(*HIERARCHY), 1, greatest(depth - 1, lit(0)).cast("int"))
    rolled_up_levels = sum(grouping(name).cast("bigint") for name in HIERARCHY)
    return (
        counts_df.rollup(*HIERARCHY)
        .agg(
            (len(HIERARCHY) - rolled_up_levels).alias("depth"),
            F.sum("rec_count").alias("rec_count"),
        )
        .select(
            "depth",
            *HIERARCHY,
            "rec_count",
            _share_of_group(depth).alias("share_of_total"),
            _share_of_group(depth, parent_path).alias("share_of_parent"),
        )
    )


def get_top_categories(
    counts_df: DataFrame, num_subjects: int = 1, num_types: int = 2
) -> DataFrame:
    """Return the top subjects and types per year and for period 'all', breaking ties by name."""
    name_cols = ["subject_name", "type_name"]
    periods = array_compact(array(lit("all"), col("open_year").cast("string")))
    is_subject = col("category_level") == "subject"
    rank_window = Window.partitionBy("period", "category_level").orderBy(
        desc("rec_count"), *name_cols
    )
    return (
        counts_df.withColumn("period", explode(periods))
        .withColumn("category_level", explode(lit(["subject", "type"])))
        .withColumn("type_name", when(~is_subject, col("type_name")))
        .groupBy("period", "category_level", *name_cols)
        .agg(F.sum("rec_count").alias("rec_count"))
        .withColumn("volume_rank", row_number().over(rank_window).cast("bigint"))
        .where(
            col("volume_rank") <= when(is_subject, num_subjects).otherwise(num_types)
        )
        .select("period", "category_level", "volume_rank", *name_cols, "rec_count")
    )


def compute_monthly_volume(counts_df: DataFrame) -> DataFrame:
    """Compute monthly volume and year-over-year change, per subject and overall (null subject)."""
    month = col("month")
    counts_df = counts_df.where("open_year is not null").selectExpr(
        "subject_name", "12 * open_year + open_month - 1 as month", "rec_count"
    )
    subject_and_overall = explode(array_distinct(array("subject_name", lit(None))))
    counts_df = materialize(counts_df, "counts").withColumn(
        "subject_name", subject_and_overall
    )
    months_df = counts_df.agg(sequence(F.min(month), F.max(month)))
    spine_df = cross_join_calendar(
        counts_df.select("subject_name").distinct(), months_df, "month"
    )

    year = integer_divide(month, 12)
    subject_window = Window.partitionBy("subject_name").orderBy(month)
    ytd_window = Window.partitionBy("subject_name", year).orderBy(month)
    prior_year_count = lag("rec_count", 12).over(subject_window)
    return fill_missing_counts(counts_df, spine_df).select(
        year.alias("open_year"),
        (month % 12 + 1).alias("open_month"),
        "subject_name",
        "rec_count",
        F.sum("rec_count").over(ytd_window).alias("year_to_date"),
        prior_year_count.alias("prior_year_count"),
        try_divide(col("rec_count") - prior_year_count, prior_year_count).alias(
            "yearly_change"
        ),
    )


def sum_by_calendar_month(counts_df: DataFrame, name_cols: list[str]) -> DataFrame:
    """Sum counts by standardized ``name_cols`` into a Jan-Dec ``months`` array and a ``total``."""
    counts_df = counts_df.where("open_month is not null")
    month_sums_sql = ", ".join(
        f"sum(if(open_month = {month}, rec_count, 0))" for month in range(1, 13)
    )
    return counts_df.groupBy(*name_cols).agg(
        expr(f"array({month_sums_sql}) as months"), F.sum("rec_count").alias("total")
    )


def seasons(counts_df: DataFrame) -> DataFrame:
    """Compute each type's seasonality: volume, share and rank by calendar month over all years."""
    rank_window = Window.partitionBy(*HIERARCHY).orderBy(desc("rec_count"))
    return (
        sum_by_calendar_month(counts_df, HIERARCHY)
        .select("*", posexplode("months").alias("position", "rec_count"))
        .select(
            *HIERARCHY,
            (col("position") + 1).cast("bigint").alias("open_month"),
            "rec_count",
            (col("rec_count") / col("total")).alias("month_share"),
            rank().over(rank_window).cast("bigint").alias("month_rank"),
        )
    )


def compute_channel_mix(
    requests_df: DataFrame, category_map_df: DataFrame
) -> DataFrame:
    """Compute each channel's share of requests by type and year. Null is the default channel."""
    type_cols = ["subject_name", "type_name"]
    counts_df = count_listed_requests(
        requests_df, category_map_df, [*type_cols, "source"], open_year=open_year()
    )
    share = _share_of_group("open_year", *type_cols).alias("channel_share")
    return counts_df.select("open_year", *type_cols, "source", "rec_count", share)


def count_by_weekday_hour(
    requests_df: DataFrame, category_map_df: DataFrame, timezone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Count each subject's requests by local weekday (Monday is 1) and hour."""
    local_time = convert_timezone(lit("UTC"), lit(timezone), "open_datetime")
    counts_df = count_listed_requests(
        dated(requests_df),
        category_map_df,
        ["subject_name"],
        local_weekday=(weekday(local_time) + 1).cast("bigint"),
        local_hour=hour(local_time).cast("bigint"),
    )
    return counts_df.withColumn("subject_share", _share_of_group("subject_name"))


def detect_volume_spikes(
    requests_df: DataFrame,
    category_map_df: DataFrame,
    days: int = 28,
    factor: int = 3,
    min_count: int = 3,
) -> DataFrame:
    """Find days when a type's volume reached ``min_count`` and ``factor`` times its trailing mean.

    The mean covers the previous ``days`` days. Dates without a full lookback window are excluded.
    """
    type_cols = ["subject_name", "type_name"]
    open_date = col("open_datetime").cast("date")
    counts_df = count_listed_requests(
        dated(requests_df), category_map_df, type_cols, open_date=open_date
    )
    counts_df = materialize(counts_df, "counts")
    first_date = counts_df.agg(F.min("open_date")).scalar()
    lookback_window = (
        Window.partitionBy(*type_cols)
        .orderBy(unix_date("open_date"))
        .rangeBetween(-days, -1)
    )
    daily_count = col("rec_count")
    prior_count = col("prior_count")
    return (
        counts_df.withColumn(
            "prior_count", zeroifnull(F.sum(daily_count).over(lookback_window))
        )
        .where(
            (daily_count >= min_count) & (days * daily_count >= factor * prior_count)
        )
        .where(datediff("open_date", first_date) >= days)
    )


def _share_of_group(*group_cols: Column | str) -> Column:
    return col("rec_count") / F.sum("rec_count").over(Window.partitionBy(*group_cols))
