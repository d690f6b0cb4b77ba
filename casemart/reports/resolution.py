"""Resolution time and backlog reports.

A case is *resolved* if it closed at or after its opening time, regardless of its status.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    last_day,
    lead,
    least,
    lit,
    make_dt_interval,
    product,
    sequence,
    when,
)

from casemart.functions.times import (
    elapsed,
    month_index,
    month_start,
    open_year,
    resolution_minutes,
    utc_literal,
)
from casemart.models.cases import standardize_cases
from casemart.operators.counts import fill_missing_counts, cross_join_calendar
from casemart.operators.ordered import prepare_ordered_groups, sum_preceding
from casemart.operators.percentiles import (
    build_histogram,
    percentile,
    group_cumulative_frequencies,
)
from casemart.operators.versions import get_latest_per_case
from casemart.schemas import STATUS_OPEN
from casemart.storage.scratch import materialize

END_OF_HISTORY = "2023-01-01"
TARGET_PERCENT = 90
AGE_BAND_DAYS = (0, 7, 30, 90, 365)

_INTERVAL_COLUMNS = ["open_datetime", "closed_datetime"]


def summarize_resolution_times(
    requests: DataFrame, category_map: DataFrame
) -> DataFrame:
    """Compute mean, median, p90 and maximum resolution time per opening year, subject and type."""
    group_columns = ["open_year", "subject_name", "type_name"]
    histogram = build_histogram(
        _get_case_durations(requests, category_map), group_columns, "minutes"
    )
    total_minutes = F.sum(col("minutes").cast("double") * col("frequency"))
    return group_cumulative_frequencies(histogram, group_columns, "minutes").agg(
        F.sum("frequency").alias("resolved_count"),
        (total_minutes / F.sum("frequency")).alias("mean_minutes"),
        percentile("minutes", 50).alias("p50_minutes"),
        percentile("minutes", 90).alias("p90_minutes"),
        F.max("minutes").alias("max_minutes"),
    )


def benchmark_against_prior_year(
    requests: DataFrame, category_map: DataFrame
) -> DataFrame:
    """Count the cases per type and year that met the SLA target derived from the prior year."""
    group_columns = ["type_name", "open_year"]
    cases = _get_case_durations(requests, category_map).where("type_name is not null")
    histogram = build_histogram(
        cases.withColumn("is_unclosed", col("closed_datetime").isNull()),
        [*group_columns, "is_unclosed"],
        "minutes",
    )
    histogram = materialize(histogram, "durations")
    targets = _compute_sla_targets(histogram, group_columns).withColumn(
        "open_year", col("open_year") + 1
    )
    return (
        histogram.join(targets, group_columns)
        .groupBy(*group_columns, "target_minutes")
        .agg(
            expr("sum(if(minutes is not null, frequency, 0)) as resolved_count"),
            expr("sum(if(minutes <= target_minutes, frequency, 0)) as met_count"),
            expr("sum(if(is_unclosed, frequency, 0)) as unclosed_count"),
        )
        .where("resolved_count > 0")
        .select(
            *[*group_columns, "target_minutes", "resolved_count", "met_count"],
            (col("met_count") / col("resolved_count")).alias("met_share"),
            "unclosed_count",
        )
    )


def find_overdue_cases(
    requests: DataFrame, category_map: DataFrame, as_of: str = END_OF_HISTORY
) -> DataFrame:
    """Return open cases older than their type's SLA target, ranked oldest first within the type."""
    is_open = (col("case_status") == STATUS_OPEN) & col("closed_datetime").isNull()
    cases = _get_case_durations(requests, category_map).select(
        "case_id",
        "type_name",
        "minutes",
        when(is_open, col("open_datetime")).alias("since"),
    )
    cases = materialize(cases.where("type_name is not null"), "cases")
    targets = _compute_sla_targets(
        build_histogram(cases, ["type_name"], "minutes"), ["type_name"]
    )
    overdue = (
        cases.withColumn(
            "age_minutes", elapsed("MINUTE", col("since"), utc_literal(as_of))
        )
        .join(materialize(targets, "targets"), "type_name")
        .where("age_minutes > target_minutes")
    )
    open_cases = cases.where("since is not null").select("type_name")
    ordered_groups = prepare_ordered_groups(
        overdue, ["type_name"], ["since", "case_id"], sized_by=open_cases
    )
    return ordered_groups.adding(ahead=sum_preceding("1")).rows.selectExpr(
        "case_id",
        "type_name",
        "age_minutes",
        "target_minutes",
        "ahead + 1 as queue_position",
    )


def compute_daily_backlog(requests: DataFrame) -> DataFrame:
    """Compute daily opened, closed and backlog counts per subject, up to the last opening date."""
    events = _get_cases_with_valid_times(requests).selectExpr(
        "subject_name",
        "stack(2, open_datetime, true, closed_datetime, false) as (time, is_opening)",
    )
    daily_counts = (
        events.where("time is not null")
        .groupBy("subject_name", col("time").cast("date").alias("report_date"))
        .agg(
            count_if("is_opening").alias("opened_count"),
            count_if(~col("is_opening")).alias("closed_count"),
        )
    )
    daily_counts = materialize(daily_counts, "days")
    openings = daily_counts.where("opened_count > 0")
    calendar = openings.agg(sequence(F.min("report_date"), F.max("report_date")))
    date_spine = cross_join_calendar(
        daily_counts.select("subject_name").distinct(), calendar, "report_date"
    )
    counts_in_range = daily_counts.where(
        col("report_date") <= openings.agg(F.max("report_date")).scalar()
    )
    cumulative_window = Window.partitionBy("subject_name").orderBy("report_date")
    backlog = F.sum(col("opened_count") - col("closed_count")).over(cumulative_window)
    return fill_missing_counts(counts_in_range, date_spine).withColumn(
        "backlog", backlog
    )


def compute_backlog_aging(
    requests: DataFrame,
    as_of: str = END_OF_HISTORY,
    age_bands: Sequence[int] = AGE_BAND_DAYS,
) -> DataFrame:
    """Count open cases per subject and age band at the end of every month before ``as_of``.

    To avoid a row per case for every month it stays open, each case emits +1 in the month it
    enters a band and -1 in the month it leaves. The backlog is the running sum of these deltas.
    """
    group_columns = ["subject_name", "older_than_days"]
    month = col("month")
    end_month = month_index(utc_literal(as_of))

    def get_timestamp_at_age(days_column: str) -> Column:
        return col("open_datetime") + make_dt_interval(days_column)

    bounds_sql = ", ".join(
        f"{low}, {high}" for low, high in pairwise([*age_bands, "null"])
    )
    deltas = (
        _get_cases_with_valid_times(requests)
        .selectExpr(
            "*",
            f"stack({len(age_bands)}, {bounds_sql}) as (older_than_days, up_to_days)",
        )
        .withColumn("enters", month_index(get_timestamp_at_age("older_than_days")))
        .withColumn(
            "leaves",
            month_index(least(get_timestamp_at_age("up_to_days"), "closed_datetime")),
        )
        .where("leaves is null or enters < leaves")
        .selectExpr(*group_columns, "stack(2, enters, 1, leaves, -1) as (month, step)")
        .where(month < end_month)
        .groupBy(*group_columns, month)
        .agg(F.sum("step").alias("step"))
    )
    window = Window.partitionBy(*group_columns).orderBy(month)
    backlog = deltas.select(
        *group_columns,
        sequence(month, coalesce(lead(month).over(window), end_month) - 1).alias(
            "months"
        ),
        F.sum("step").over(window).alias("open_count"),
    )
    return (
        backlog.where("open_count > 0")
        .withColumn("month", explode("months"))
        .select(
            "subject_name",
            last_day(month_start(month)).alias("month_end"),
            col("older_than_days").cast("bigint"),
            "open_count",
        )
    )


def compute_survival_curve(
    requests: DataFrame, as_of: str = END_OF_HISTORY
) -> DataFrame:
    """Compute each subject's Kaplan-Meier curve: the share of cases still open by age in days.

    A case not closed by ``as_of`` counts as at risk until that time and is then right-censored.
    """
    opened_at = col("open_datetime")
    closed_at = col("closed_datetime")
    cutoff = utc_literal(as_of)
    is_closed = coalesce(closed_at <= cutoff, lit(False))
    window = Window.partitionBy("subject_name")
    exit_count = col("closed_count") + col("censored_count")
    conditional_survival = 1 - col("closed_count") / col("at_risk")
    return (
        _get_cases_with_valid_times(requests)
        .where(opened_at < cutoff)
        .groupBy(
            "subject_name",
            elapsed("DAY", opened_at, least(closed_at, cutoff)).alias("age_days"),
        )
        .agg(
            count_if(is_closed).alias("closed_count"),
            count_if(~is_closed).alias("censored_count"),
        )
        .withColumn("at_risk", F.sum(exit_count).over(window.orderBy(desc("age_days"))))
        .select(
            *["subject_name", "age_days", "at_risk", "closed_count", "censored_count"],
            product(conditional_survival)
            .over(window.orderBy("age_days"))
            .alias("still_open_share"),
        )
    )


def _get_case_durations(requests: DataFrame, category_map: DataFrame) -> DataFrame:
    cases = standardize_cases(requests, category_map, "case_status", *_INTERVAL_COLUMNS)
    return cases.select("*", open_year(), resolution_minutes().alias("minutes"))


def _compute_sla_targets(histogram: DataFrame, group_columns: list[str]) -> DataFrame:
    target = percentile("minutes", TARGET_PERCENT).alias("target_minutes")
    return group_cumulative_frequencies(histogram, group_columns, "minutes").agg(target)


def _get_cases_with_valid_times(requests: DataFrame) -> DataFrame:
    cases = get_latest_per_case(requests, ["subject_name", *_INTERVAL_COLUMNS])
    return cases.where("open_datetime <= coalesce(closed_datetime, open_datetime)")
