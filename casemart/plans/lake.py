"""The data lake of delivered rows, and the staging table loaded from it."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from casemart.functions.times import open_year
from casemart.models.staging import STAGING, STAGING_VIEW, conform_to_staging_schema
from casemart.operators.versions import get_latest_per_case
from casemart.schemas import LANDED_REQUEST_SCHEMA
from casemart.storage.namespace import Draft, Namespace, Release, Table

RETENTION_DAYS = 30

LAKE = Table(
    "lake",
    LANDED_REQUEST_SCHEMA,
    partition_by=["run_date", "feed_year"],
    compression="gzip",
)
ARCHIVE = Table(
    "lake_archive",
    LANDED_REQUEST_SCHEMA,
    partition_by=["feed_year"],
    compression="gzip",
)


def write_to_lake(draft: Draft, delivered: DataFrame) -> None:
    """Write rows to the lake, overwriting the matching run date and feed year partitions.

    Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    """
    rows = delivered.select(*LANDED_REQUEST_SCHEMA).hint(
        "rebalance", *LAKE.partition_by
    )
    draft.replace_partitions(LAKE, rows)


def append_to_staging(
    draft: Draft, run_date: date, years: Sequence[int] | None = None
) -> None:
    """Append one run's lake rows for the given years (default all) to the staging table."""
    landed = draft.read(LAKE).where(col("run_date") == run_date)
    if years is not None:
        landed = landed.where(col("feed_year").isin(list(years)))
    draft.append(STAGING, landed.select("*", open_year()))


def stage_run(warehouse: Namespace, run_date: date) -> None:
    """Truncate staging, reload it with one run from the lake, and refresh the staging view."""
    with warehouse.publishing() as draft:
        draft.clear(STAGING)
        append_to_staging(draft, run_date)
    staged_requests(draft).createOrReplaceTempView(STAGING_VIEW)


def staged_requests(release: Release) -> DataFrame:
    """Return the typed view of the staging table."""
    return conform_to_staging_schema(release.read(STAGING), "open_year")


def list_run_dates(release: Release) -> list[date]:
    """Return the lake's sorted run dates from its partition names, without reading data."""
    return sorted(
        {_parse_run_date(partition) for partition in release.partitions(LAKE)}
    )


def archive_expired(warehouse: Namespace, retention_days: int = RETENTION_DAYS) -> None:
    """Archive runs at least ``retention_days`` older than the newest, keeping one row per case.

    Rows with a null case id can't be deduplicated and are all kept. The archive is written and the
    lake partitions are dropped in one release, so an interruption can't lose or duplicate rows.
    """
    run_dates = list_run_dates(warehouse.latest())
    expired_dates = [
        day for day in run_dates if day <= run_dates[-1] - timedelta(retention_days)
    ]
    if not expired_dates:
        return
    with warehouse.publishing() as draft:
        expired_rows = draft.read(LAKE).where(col("run_date") <= expired_dates[-1])
        rows = draft.read(ARCHIVE).unionByName(expired_rows)
        cases = get_latest_per_case(rows, list(LANDED_REQUEST_SCHEMA), by_run=True)
        archive = cases.unionByName(rows.where("case_id is null"))
        draft.replace(ARCHIVE, archive.hint("rebalance", *ARCHIVE.partition_by))
        draft.drop_partitions(
            LAKE,
            [
                name
                for name in draft.partitions(LAKE)
                if _parse_run_date(name) in expired_dates
            ],
        )


def read_all_tiers(release: Release) -> DataFrame:
    """Return all lake rows, labeled with their ``tier``: 'recent' or 'archive'."""
    recent = release.read(LAKE).withColumn("tier", lit("recent"))
    return recent.unionByName(release.read(ARCHIVE).withColumn("tier", lit("archive")))


def _parse_run_date(partition: str) -> date:
    return date.fromisoformat(partition.partition("/")[0].removeprefix("run_date="))
