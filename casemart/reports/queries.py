"""Reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from casemart.models.categories import standardize_names
from casemart.models.report import (
    count_monthly_by_raw_names,
    count_by_raw_names,
    build_report_from_raw_counts,
)
from casemart.models.staging import union_history_and_changes
from casemart.plans.incremental_build import apply_runs
from casemart.reports import dashboard, estimates, resolution, volume
from casemart.sources.inputs import Inputs
from casemart.storage.namespace import Namespace


def monthly_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per opening month and standard category in a single scan of the history."""
    inputs = Inputs(spark, data_dir)
    counts = count_monthly_by_raw_names(inputs.history)
    return build_report_from_raw_counts(counts, inputs.category_map, listed_only=True)


def category_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed and unlisted names at each level of the category hierarchy."""
    inputs = Inputs(spark, data_dir)
    counts = standardize_names(count_by_raw_names(inputs.history), inputs.category_map)
    return volume.count_names_per_level(counts, inputs.category_map)


def category_volume_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down request volume by the category hierarchy, with subtotals and shares."""
    inputs = Inputs(spark, data_dir)
    counts = volume.count_listed_requests(
        inputs.history, inputs.category_map, volume.HIERARCHY
    )
    return volume.compute_volume_breakdown(counts)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top subject and the top two types by volume, overall and per year."""
    return volume.get_top_categories(_monthly_counts(Inputs(spark, data_dir)))


def monthly_volume_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume, overall and per subject, with a year-over-year comparison."""
    return volume.compute_monthly_volume(_monthly_counts(Inputs(spark, data_dir)))


def seasonal_peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the calendar months in which each request category peaks."""
    return volume.seasons(_monthly_counts(Inputs(spark, data_dir)))


def dashboard_from_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all accepted runs, then fill the dashboard's panels from the stored report alone."""
    inputs = Inputs(spark, data_dir)
    warehouse = Namespace.scratch(spark)
    apply_runs(
        warehouse,
        union_history_and_changes(inputs.history, inputs.changes),
        inputs.category_map,
    )
    return dashboard.panels(warehouse)


def submission_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the submission channel mix per request category and year."""
    inputs = Inputs(spark, data_dir)
    return volume.compute_channel_mix(inputs.history, inputs.category_map)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each subject's requests by local weekday and hour, for staffing."""
    inputs = Inputs(spark, data_dir)
    return volume.count_by_weekday_hour(inputs.history, inputs.category_map)


def daily_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a category's volume spiked above its recent baseline, e.g. after a storm."""
    inputs = Inputs(spark, data_dir)
    return volume.detect_volume_spikes(inputs.history, inputs.category_map)


def resolution_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize resolution times per request type and year, with exact percentiles."""
    inputs = Inputs(spark, data_dir)
    return resolution.summarize_resolution_times(inputs.history, inputs.category_map)


def sla_prior_year_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each type's yearly resolution times with an SLA target based on the prior year."""
    inputs = Inputs(spark, data_dir)
    return resolution.benchmark_against_prior_year(inputs.history, inputs.category_map)


def overdue_open_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open cases older than the 90th percentile resolution time of their type."""
    inputs = Inputs(spark, data_dir)
    return resolution.find_overdue_cases(inputs.history, inputs.category_map)


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened cases, closed cases and the open backlog per subject and day."""
    return resolution.compute_daily_backlog(Inputs(spark, data_dir).history)


def month_end_backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each subject's month-end backlog by age, to distinguish surges from stale cases."""
    return resolution.compute_backlog_aging(Inputs(spark, data_dir).history)


def closure_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of cases still open by age in days, right-censoring unclosed cases."""
    return resolution.compute_survival_curve(Inputs(spark, data_dir).history)


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a location sketch per year and subject, then estimate distinct counts and totals."""
    sketches = estimates.place_sketches(Inputs(spark, data_dir).history)
    stored_sketches = Namespace.scratch(spark).publish(
        estimates.PLACE_SKETCHES, sketches
    )
    return estimates.estimate_distinct_locations(stored_sketches)


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail resolution times per subject and overall, for fast dashboards."""
    return estimates.estimate_resolution_quantiles(Inputs(spark, data_dir).history)


def approx_heavy_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations with a large share of requests, such as fallback points that skew maps."""
    return estimates.find_frequent_locations(Inputs(spark, data_dir).history)


def _monthly_counts(inputs: Inputs) -> DataFrame:
    return volume.count_monthly_requests(inputs.history, inputs.category_map)
