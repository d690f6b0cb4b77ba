"""The raw history table for full rebuilds, partitioned by open year and clustered by case id."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from casemart.functions.times import open_month, open_year
from casemart.models.dates import DIM_DATES
from casemart.models.facts import FACT_REQUESTS
from casemart.models.report import MONTH_KEY, MONTHLY_REPORT
from casemart.models.staging import conform_to_staging_schema
from casemart.operators.counts import sum_counts_by_key
from casemart.operators.versions import get_latest_per_case
from casemart.plans.full_build import rebuild
from casemart.quality.checks import UNKNOWN_STATUS
from casemart.schemas import REQUEST_SCHEMA
from casemart.storage.namespace import Namespace, Release, Table
from casemart.storage.scratch import materialize

RAW_HISTORY = Table(
    "raw_history",
    REQUEST_SCHEMA | {"open_year": "bigint"},
    partition_by=["open_year"],
    cluster_by=["case_id"],
)

_LAST_RUN_KEY = "history_last_run"


def store_history(warehouse: Namespace, history: DataFrame) -> None:
    """Overwrite the history table and reset its last-run watermark."""
    with warehouse.publishing(**{_LAST_RUN_KEY: ""}) as draft:
        draft.replace(
            RAW_HISTORY, conform_to_staging_schema(history).select("*", open_year())
        )


def update_history(warehouse: Namespace, changes: DataFrame) -> list[date]:
    """Apply runs after the watermark and return the run dates skipped due to an unknown status.

    The latest version of each incoming case replaces all its stored rows, and rows without a case
    id are appended. Each affected year partition is rewritten once, regardless of the run count.
    """
    if last_run := warehouse.latest().notes.get(_LAST_RUN_KEY):
        changes = changes.where(col("run_date") > date.fromisoformat(last_run))
    check_results = (
        changes.groupBy("run_date").agg(expr(f"bool_or({UNKNOWN_STATUS})")).collect()
    )
    valid_run_dates = [
        run_date for run_date, is_blocked in check_results if not is_blocked
    ]
    if valid_run_dates:
        valid_changes = changes.where(col("run_date").isin(valid_run_dates))
        with warehouse.publishing(
            **{_LAST_RUN_KEY: max(valid_run_dates).isoformat()}
        ) as draft:
            cases = materialize(
                get_latest_per_case(valid_changes, by_run=True), "cases"
            )
            new_rows = cases.unionByName(
                conform_to_staging_schema(valid_changes).where("case_id is null")
            )
            draft.exchange(
                RAW_HISTORY, cases.select("case_id"), new_rows.select("*", open_year())
            )
    return sorted(run_date for run_date, is_blocked in check_results if is_blocked)


def rebuild_from_history(warehouse: Namespace, category_map: DataFrame) -> bool:
    """Run :func:`~casemart.plans.full_build.rebuild` on the namespace's history table."""
    if not warehouse.latest().has(RAW_HISTORY):
        raise ValueError(f"{warehouse.path} has no stored history")
    return rebuild(warehouse, warehouse.read(RAW_HISTORY), category_map)


def summarize_history_by_year(history: DataFrame) -> DataFrame:
    """Return the row count, case count, case id range and open time range for each year."""
    return history.groupBy("open_year").agg(
        count("*").alias("row_count"),
        count_distinct("case_id").alias("case_count"),
        F.min("case_id").alias("min_case_id"),
        F.max("case_id").alias("max_case_id"),
        F.min("open_datetime").alias("first_open"),
        F.max("open_datetime").alias("last_open"),
    )


def reconcile_monthly_counts(release: Release) -> DataFrame:
    """Compare counts per open month between the history table and the star schema built from it."""
    facts = release.read(FACT_REQUESTS)
    sources = {
        "history_rows": release.read(RAW_HISTORY).select("open_year", open_month()),
        "date_rows": release.read(DIM_DATES).select("open_year", open_month()),
        "fact_rows": facts,
        "place_count": facts.select(*MONTH_KEY, "geography_id").distinct(),
        "report_rows": release.read(MONTHLY_REPORT),
    }
    unit_counts = {name: df.withColumn("one", lit(1)) for name, df in sources.items()}
    return sum_counts_by_key(MONTH_KEY, "one", **unit_counts)
