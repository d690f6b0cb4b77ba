"""Monthly request volume forecasts per subject, based on prior years.

A month's forecast is the subject's mean for that calendar month, extrapolated at the citywide
growth rate. When the variation between months is consistent with sampling noise, as for low-volume
subjects, the monthly means are shrunk toward the subject's overall mean (James-Stein shrinkage).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    greatest,
    lit,
    max_by,
    sequence,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from casemart.functions.times import month_index
from casemart.learning.metrics import report_metrics
from casemart.operators.counts import fill_missing_counts, cross_join_calendar
from casemart.operators.upserts import filter_by_keys
from casemart.reports.volume import dated, count_listed_requests
from casemart.storage.namespace import Namespace, Table
from casemart.storage.scratch import materialize

VOLUME_FORECAST = Table(
    "volume_forecast",
    {
        "subject_name": "string",
        "open_month": "bigint",
        "forecast_count": "double",
        "actual_count": "bigint",
        "baseline_count": "double",
    },
)


def forecast_year(
    requests_df: DataFrame, category_map_df: DataFrame, year: int
) -> DataFrame:
    """Return twelve monthly forecasts and actual counts for each subject seen before ``year``.

    The baseline for each month is one twelfth of the subject's total for the previous year.
    """
    forecast_start = year * 12
    month, count = col("month"), col("rec_count")
    counts_df = count_listed_requests(
        dated(requests_df),
        category_map_df,
        ["subject_name"],
        month=month_index(col("open_datetime")),
    )
    counts_df = materialize(counts_df.where(month < forecast_start + 12), "counts")
    history_df = counts_df.where(month < forecast_start)
    months_df = history_df.agg(sequence(F.min(month), lit(forecast_start + 11)))
    subjects_df = history_df.select("subject_name").distinct()
    series_df = fill_missing_counts(
        filter_by_keys(counts_df, subjects_df),
        cross_join_calendar(subjects_df, months_df, "month"),
    )

    past_month = when(month < forecast_start, month)
    past_count = when(month < forecast_start, count)
    seasonal_stats_df = series_df.groupBy(
        "subject_name", (month % 12 + 1).alias("open_month")
    ).agg(
        avg(past_count).alias("mean"),
        F.count(past_count).alias("years"),
        zeroifnull(F.max(month) - avg(past_month)).alias("months_ahead"),
        covar_pop(past_month, past_count).alias("rise"),
        var_pop(past_month).alias("spread"),
        max_by(count, month).alias("actual_count"),
        zeroifnull(max_by(count, past_month)).alias("last_year"),
    )
    seasonal_stats_df = materialize(seasonal_stats_df, "seasons")
    growth_rate = seasonal_stats_df.selectExpr(
        "zeroifnull(try_divide(sum(rise), sum(spread * mean)))"
    ).scalar()

    subject_window = Window.partitionBy("subject_name")
    level = avg("mean").over(subject_window)
    noise_ratio = try_divide(
        try_divide(level, "years"), var_pop("mean").over(subject_window)
    )
    seasonal_effect = zeroifnull(
        greatest(1 - noise_ratio, lit(0.0)) * (col("mean") - level)
    )
    trend = greatest(1 + growth_rate * col("months_ahead"), lit(0.0))
    return seasonal_stats_df.withColumns(
        {
            "forecast_count": (level + seasonal_effect) * trend,
            "baseline_count": F.sum("last_year").over(subject_window) / 12,
        }
    ).select(*VOLUME_FORECAST.columns)


def publish_forecast(
    warehouse: Namespace,
    requests_df: DataFrame,
    category_map_df: DataFrame,
    year: int = 2022,
) -> DataFrame:
    """Publish the :func:`forecast_year` output with the forecast and baseline absolute errors."""
    with warehouse.publishing() as draft:
        draft.replace(
            VOLUME_FORECAST, forecast_year(requests_df, category_map_df, year)
        )
        metrics_df = draft.read(VOLUME_FORECAST).selectExpr(
            "sum(abs(forecast_count - actual_count)) as forecast_error",
            "sum(abs(baseline_count - actual_count)) as baseline_error",
        )
        report_metrics(draft, VOLUME_FORECAST.name, metrics_df)
    return warehouse.read(VOLUME_FORECAST)
