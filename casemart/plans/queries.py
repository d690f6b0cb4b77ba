"""Entry points that run each warehouse job on a folder of input tables, in a scratch namespace.

Every function returns its job's published output, read back from storage. To persist a warehouse,
call the job directly with your own :class:`~casemart.storage.namespace.Namespace`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, when, zeroifnull

from casemart.functions.keys import category_key
from casemart.models.categories import (
    DIM_CATEGORIES,
    build_category_dimension,
    build_listed_categories,
)
from casemart.models.dates import DIM_CASE_DATES, DIM_DATES, build_date_dimension
from casemart.models.facts import FACT_CASES, FACT_REQUESTS
from casemart.models.geography import DIM_GEOGRAPHY, build_geography_dimension
from casemart.models.report import (
    MONTHLY_REPORT,
    REPORT_GROUP,
    count_monthly_by_raw_names,
    count_by_raw_names,
)
from casemart.models.staging import (
    HISTORY,
    Run,
    union_history_and_changes,
    list_ordered_runs,
    split_by_run,
)
from casemart.operators.counts import sum_counts_by_key
from casemart.plans import (
    case_load,
    category_upkeep,
    corrections,
    full_build,
    history,
    incremental_build,
    journal,
    lake,
    load,
    report_refresh,
)
from casemart.plans.incremental_build import merge_runs_sequentially
from casemart.schemas import (
    COORDINATE_COLUMNS,
    CATEGORY_NAME_COLUMNS,
    LOCATION_COLUMNS,
    REQUEST_SCHEMA,
    TIMESTAMP_COLUMNS,
)
from casemart.session import run_concurrently
from casemart.sources.inputs import Inputs
from casemart.sources.landing import Landing
from casemart.storage.namespace import DEVELOPMENT, PRODUCTION, Namespace, Release
from casemart.storage.scratch import materialize, new_scratch_path

_FACT_COLUMNS = [
    "case_id",
    "object_id",
    "category_id",
    "date_id",
    "case_status",
    "geography_id",
]
_DURATION_COLUMNS = ["duration_minutes", "duration_hours", "duration_days"]
_STORED_CASE_COLUMNS = [
    "run_date as source_run_date",
    "subject_name",
    "type_name",
    "case_status",
    *TIMESTAMP_COLUMNS,
]


def incremental_load_run(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Sequence[int] | None = None,
    target: str = PRODUCTION,
) -> DataFrame:
    """Run the scheduled load on top of all earlier runs, and return the monthly report."""
    inputs = Inputs(spark, data_dir)
    warehouse = Namespace.scratch(spark, target)

    def backfill_earlier_runs() -> None:
        load.import_load_log(warehouse, inputs.load_log)
        earlier_rows = union_history_and_changes(inputs.history, inputs.changes)
        load.backfill_deliveries(warehouse, earlier_rows, inputs.category_map)

    landing, _ = run_concurrently(
        spark, lambda: _build_landing_zone(inputs), backfill_earlier_runs
    )
    load.run_load(warehouse, landing, inputs.category_map, load.today(), years)
    return warehouse.read(MONTHLY_REPORT)


def yearly_extract_load(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Sequence[int] | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Land, stage and record each changed year; return the outcomes (loaded, skipped or failed)."""
    inputs = Inputs(spark, data_dir)
    warehouse = Namespace.scratch(spark)
    landing, _ = run_concurrently(
        spark,
        lambda: _build_landing_zone(inputs),
        lambda: load.import_load_log(warehouse, inputs.load_log),
    )
    return load.load_years(warehouse, landing, run_date or load.today(), years)


def initial_backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load into an empty warehouse with no watermarks, and return its cases."""
    inputs = Inputs(spark, data_dir)
    warehouse = Namespace.scratch(spark)
    load.run_load(
        warehouse, _build_landing_zone(inputs), inputs.category_map, load.today()
    )
    return incremental_build.read_case_details(warehouse.latest()).select(
        *["case_id", "object_id", "subject_name", "type_name", "case_status"],
        *[*TIMESTAMP_COLUMNS, "geometry_x", "geometry_y"],
    )


def lake_to_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all runs to the lake, stage the last two in order, and return the final staged rows."""
    warehouse = _build_lake_warehouse(Inputs(spark, data_dir))
    for run_date in lake.list_run_dates(warehouse.latest())[-2:]:
        lake.stage_run(warehouse, run_date)
    return lake.staged_requests(warehouse.latest())


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake's expired runs into one archive row per case, and return all lake rows."""
    warehouse = _build_lake_warehouse(Inputs(spark, data_dir))
    lake.archive_expired(warehouse)
    return lake.read_all_tiers(warehouse.latest()).select(
        *REQUEST_SCHEMA, "run_date", "tier"
    )


def warehouse_restore_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore all accepted runs from the compacted journal, and return the monthly report."""
    inputs = Inputs(spark, data_dir)
    source, _ = _build_incremental_warehouse(inputs)
    source.publish(category_upkeep.CATEGORY_LIST, inputs.category_map)
    journal.compact_expired(source, lake.RETENTION_DAYS)
    restored = Namespace.scratch(spark)
    corrections.restore_from_lake(restored, source.latest())
    return restored.read(MONTHLY_REPORT)


def blocked_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the blocked runs without their invalid rows, and return the action taken per case."""
    inputs = Inputs(spark, data_dir)
    warehouse, blocked_runs = _build_incremental_warehouse(inputs)
    previous_facts = warehouse.read(FACT_CASES).selectExpr(
        "case_id", "struct(run_date) as before"
    )
    for run in blocked_runs:
        corrections.replay_blocked_run(warehouse, run, inputs.category_map)
    action = (
        when(isnull("before"), "inserted")
        .when(expr("before.run_date <=> run_date"), "kept")
        .otherwise("replaced")
    )
    cases = incremental_build.read_cases_with_dates(warehouse.latest()).join(
        previous_facts, "case_id", "left"
    )
    cases_with_action = cases.withColumn("replay_action", action)
    return cases_with_action.selectExpr(
        "case_id", "replay_action", *_STORED_CASE_COLUMNS
    )


def merged_run_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the second-to-last merged run, and return the action taken for each of its cases."""
    warehouse, _ = _build_incremental_warehouse(Inputs(spark, data_dir))
    rollback_dates = journal.list_merged_dates(warehouse.latest())[-2:-1]
    rollback_entries = warehouse.read(journal.JOURNAL).where(
        col("run_date").isin(rollback_dates)
    )
    for run_date in rollback_dates:
        corrections.roll_back_run(warehouse, run_date)
    action = (
        when(isnull("category_id"), "removed")
        .when(expr("run_date > withdrawn"), "kept")
        .otherwise("restored")
    )
    affected_cases = (
        rollback_entries.selectExpr("case_id", "run_date as withdrawn")
        .dropna()
        .distinct()
    )
    cases = affected_cases.join(
        incremental_build.read_cases_with_dates(warehouse.latest()), "case_id", "left"
    )
    cases_with_action = cases.withColumn("rollback_action", action)
    return cases_with_action.selectExpr(
        "case_id", "rollback_action", *_STORED_CASE_COLUMNS
    )


def history_table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history partitioned by opening year and clustered by case; summarize each year."""
    warehouse = Namespace.scratch(spark)
    history.store_history(warehouse, Inputs(spark, data_dir).history)
    return history.summarize_history_by_year(warehouse.read(history.RAW_HISTORY))


def stored_history_rebuild(
    spark: SparkSession, data_dir: str, *, target: str = PRODUCTION
) -> DataFrame:
    """Apply runs to the stored history, rebuild the star schema, and reconcile monthly counts."""
    inputs = Inputs(spark, data_dir)
    warehouse = Namespace.scratch(spark, target)
    history.store_history(warehouse, inputs.history)
    history.update_history(warehouse, inputs.changes)
    is_published = history.rebuild_from_history(warehouse, inputs.category_map)
    return history.reconcile_monthly_counts(warehouse.latest()).where(lit(is_published))


def load_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs, interrupting the last after staging and after publishing; return the audit."""
    runs = split_by_run(Inputs(spark, data_dir).changes)
    root = new_scratch_path(spark, "warehouse")
    last_run = max(runs, default=None)
    for stop_point in [
        (last_run, case_load.stage),
        (last_run, case_load.publish),
        None,
    ]:
        case_load.load_runs(Namespace(spark, root), runs, stop_after=stop_point)

    release = Namespace(spark, root).latest()
    return sum_counts_by_key(
        case_load.DELIVERY_KEY,
        "rows",
        record_cnt=release.read(case_load.RUN_AUDIT).withColumnRenamed(
            "record_cnt", "rows"
        ),
        cases_held=release.read(case_load.LOADED_CASES).withColumn("rows", lit(1)),
    )


def warehouse_full_rebuild(
    spark: SparkSession, data_dir: str, *, target: str = PRODUCTION
) -> DataFrame:
    """Validate the history, rebuild the whole star schema, and return its monthly report."""
    inputs = Inputs(spark, data_dir)
    warehouse = Namespace.scratch(spark, target)
    full_build.rebuild(warehouse, inputs.history, inputs.category_map)
    return warehouse.read(MONTHLY_REPORT)


def dim_categories_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension from the category list."""
    rows = build_listed_categories(Inputs(spark, data_dir).category_map)
    return Namespace.scratch(spark).publish(DIM_CATEGORIES, rows).drop("name_lengths")


def dim_dates_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the history's distinct timestamps, with durations."""
    rows = build_date_dimension(Inputs(spark, data_dir).history)
    return (
        Namespace.scratch(spark)
        .publish(DIM_DATES, rows)
        .select("date_id", *TIMESTAMP_COLUMNS, *_DURATION_COLUMNS)
    )


def dim_geography_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension from the history's distinct locations."""
    rows = build_geography_dimension(Inputs(spark, data_dir).history)
    return Namespace.scratch(spark).publish(DIM_GEOGRAPHY, rows)


def fact_requests_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table and its dimensions for all requests with a listed category."""
    return (
        _build_full_star_schema(Inputs(spark, data_dir))
        .read(FACT_REQUESTS)
        .select(*_FACT_COLUMNS)
    )


def star_request_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema and return a denormalized table for dashboard drill-down."""
    return full_build.read_request_details(
        _build_full_star_schema(Inputs(spark, data_dir))
    ).select(
        "case_id",
        "object_id",
        *CATEGORY_NAME_COLUMNS,
        "source",
        "case_status",
        *TIMESTAMP_COLUMNS,
        *_DURATION_COLUMNS,
        *COORDINATE_COLUMNS,
    )


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema; count dropped rows, unused dimension rows and broken foreign keys."""
    inputs = Inputs(spark, data_dir)
    return full_build.audit_star_schema(_build_full_star_schema(inputs), inputs.history)


def warehouse_incremental_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and merge the history and each run in order, skipping blocked runs; return cases."""
    inputs = Inputs(spark, data_dir)
    warehouse = Namespace.scratch(spark)
    for run in list_ordered_runs(inputs.history, inputs.changes):
        incremental_build.apply_run(warehouse, run, inputs.category_map)
    return incremental_build.read_case_details(warehouse.latest()).select(
        "case_id",
        "object_id",
        *CATEGORY_NAME_COLUMNS,
        "case_status",
        *TIMESTAMP_COLUMNS,
        "duration_minutes",
        *LOCATION_COLUMNS,
    )


def dim_categories_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all runs into the category dimension, adding unlisted categories as NEW."""
    inputs = Inputs(spark, data_dir)
    release = _merge_all_runs(
        inputs, incremental_build.merge_categories, inputs.category_map
    )
    return release.read(DIM_CATEGORIES).drop("name_lengths")


def dim_dates_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all runs into the per-case date dimension, moving cases whose partition year changes."""
    release = _merge_all_runs(Inputs(spark, data_dir), incremental_build.merge_dates)
    return release.read(DIM_CASE_DATES).select(
        "case_id", "open_year", *TIMESTAMP_COLUMNS, *_DURATION_COLUMNS
    )


def dim_geography_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all runs into the geography dimension, keeping locations no longer referenced."""
    release = _merge_all_runs(
        Inputs(spark, data_dir), incremental_build.merge_geography
    )
    return release.read(DIM_GEOGRAPHY)


def fact_requests_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all runs into the fact table and its dimensions, keeping one fact per case."""
    inputs = Inputs(spark, data_dir)
    release = _merge_all_runs(inputs, incremental_build.merge_run, inputs.category_map)
    return release.read(FACT_CASES).select(*_FACT_COLUMNS)


def monthly_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly report for each run, and return the counts that each run changed."""
    inputs = Inputs(spark, data_dir)
    release = _merge_all_runs(
        inputs, report_refresh.refresh_report, inputs.category_map
    )
    return (
        release.read(report_refresh.REPORT_CHANGES)
        .where(col("batch") != HISTORY)
        .selectExpr(
            "try_cast(batch as date) as run_date",
            *REPORT_GROUP,
            "old_count",
            "new_count",
        )
    )


def idempotent_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, rerun with empty and then identical input, and summarize the changes."""
    inputs = Inputs(spark, data_dir)
    warehouse = Namespace.scratch(spark)
    staged = inputs.history.where("case_id is not null")
    runs = {"first": staged, "quiet": staged.where(lit(False)), "replay": staged}
    merge_fn = incremental_build.merge_run
    releases = {
        name: merge_runs_sequentially(
            warehouse, [Run.of(rows)], merge_fn, inputs.category_map
        )
        for name, rows in runs.items()
    }
    return incremental_build.summarize_table_changes(releases).withColumnRenamed(
        "release", "rerun"
    )


def category_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the category list from its CSV lines, quarantining invalid lines."""
    warehouse = Namespace.scratch(spark)
    category_upkeep.load_category_list(
        warehouse, Inputs(spark, data_dir).category_lines
    )
    return warehouse.read(category_upkeep.CATEGORY_LIST)


def category_edit_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the proposed edits to the stored dimension; return each change and its request count."""
    inputs = Inputs(spark, data_dir)
    counts = materialize(count_by_raw_names(inputs.history), "counts")
    warehouse = Namespace.scratch(spark)
    with warehouse.publishing() as draft:
        draft.replace(
            DIM_CATEGORIES, build_category_dimension(counts, inputs.category_map)
        )
    with warehouse.publishing() as draft:
        restated = category_upkeep.restate_categories(draft, inputs.category_edits)
    request_counts = counts.select(*category_key(), "rec_count")
    return restated.join(request_counts, list(DIM_CATEGORIES.key), "left").select(
        *["category_id", "subject_name", "reason_name", "orig_type_name", "orig_title"],
        *["old_type_name", "old_title", "old_source", "type_name", "title", "source"],
        zeroifnull("rec_count").alias("request_rows"),
    )


def dev_prod_report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with the proposed edits in development, and compare it with production."""
    inputs = Inputs(spark, data_dir)
    root = new_scratch_path(spark, "warehouse")
    production, development = (
        Namespace(spark, root, name) for name in (PRODUCTION, DEVELOPMENT)
    )
    counts = materialize(count_monthly_by_raw_names(inputs.history), "counts")
    edited_map = category_upkeep.apply_category_edits(
        inputs.category_map, inputs.category_edits
    )
    run_concurrently(
        spark,
        lambda: category_upkeep.publish_report(production, counts, inputs.category_map),
        lambda: category_upkeep.publish_report(development, counts, edited_map),
    )
    return category_upkeep.diff_reports(production, development)


def new_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest standard type for each request type missing from the category list."""
    inputs = Inputs(spark, data_dir)
    return category_upkeep.suggest_types(inputs.history, inputs.category_map)


def _build_landing_zone(inputs: Inputs) -> Landing:
    """Build a landing zone from the API responses recorded in the input tables."""
    landing = Landing(inputs.spark, new_scratch_path(inputs.spark, "landing"))
    landing.add(layers=inputs.layers, counts=inputs.counts, pages=inputs.pages)
    return landing


def _build_lake_warehouse(inputs: Inputs) -> Namespace:
    warehouse = Namespace.scratch(inputs.spark)
    with warehouse.publishing() as draft:
        lake.write_to_lake(draft, inputs.changes)
    return warehouse


def _build_incremental_warehouse(inputs: Inputs) -> tuple[Namespace, list[Run]]:
    """Build an incremental warehouse from the history and all runs; also return the blocked runs."""
    warehouse = Namespace.scratch(inputs.spark)
    delivered = union_history_and_changes(inputs.history, inputs.changes)
    return warehouse, incremental_build.apply_runs(
        warehouse, delivered, inputs.category_map
    )


def _build_full_star_schema(inputs: Inputs) -> Release:
    warehouse = Namespace.scratch(inputs.spark)
    with warehouse.publishing() as draft:
        full_build.write_star_schema(draft, inputs.history, inputs.category_map)
    return warehouse.latest()


def _merge_all_runs(inputs: Inputs, merge_fn, *args) -> Release:
    runs = list_ordered_runs(inputs.history, inputs.changes)
    return merge_runs_sequentially(
        Namespace.scratch(inputs.spark), runs, merge_fn, *args
    )
