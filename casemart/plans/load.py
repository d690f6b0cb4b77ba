"""Incremental load of new and updated requests from a landing zone into the warehouse.

A load publishes in steps, and each release records the step reached:

* ``started``: staging is empty, and any lake partitions from an unfinished load are dropped;
* ``staged``: the deltas of all complete, changed years are in the lake and in staging;
* ``merged``: the deltas have passed the quality checks and are in the star schema and the report;
* ``recorded``: their audit rows are in the load log, which advances the watermarks.

The watermarks advance last, so if a load is interrupted or blocked before ``merged``, its delta is
reprocessed. A load interrupted after that step only needs its audit rows written.
"""

import time
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, max_by, size, struct, when

from casemart.feed.documents import (
    PAGE_KEY,
    get_expected_rows_per_pull,
    feature_value,
    extract_request_columns,
    with_features,
)
from casemart.feed.watermarks import is_in_delta, get_year_load_states
from casemart.models.staging import HISTORY, STAGING, Run
from casemart.operators.skew import join_lookup
from casemart.plans import lake
from casemart.plans.incremental_build import apply_run, merge_run
from casemart.schemas import LOAD_LOG_SCHEMA, REQUEST_SCHEMA
from casemart.sources.landing import Landing
from casemart.storage.namespace import Draft, Namespace, Release, Table
from casemart.storage.scratch import materialize

STARTED = "started"
STAGED = "staged"
MERGED = "merged"
RECORDED = "recorded"

LOAD_LOG = Table("load_log", LOAD_LOG_SCHEMA)
YEAR_OUTCOMES = Table(
    "year_outcomes",
    {
        "feed_year": "bigint",
        "outcome": "string",
        "prior_watermark": "bigint",
        "data_last_edit_date": "bigint",
        "max_record_cnt": "bigint",
        "record_cnt": "bigint",
        "new_watermark": "bigint",
    },
)


def today() -> date:
    """Return the current UTC date, the default run date for a load."""
    return datetime.now(UTC).date()


def run_load(
    warehouse: Namespace,
    landing: Landing,
    category_map: DataFrame,
    run_date: date,
    years: Sequence[int] | None = None,
) -> bool:
    """Run the scheduled load: stage, validate, merge and record the given years (default all).

    Returns False if a quality check blocked the run. Call it again to recover from an interruption.
    """
    finish_interrupted_load(warehouse)
    stage_changed_years(warehouse, landing, run_date, years)
    run = Run.of(warehouse.read(STAGING), run_date)
    if not apply_run(warehouse, run, category_map, load_step=MERGED):
        return False
    record_loads(warehouse)
    return True


def finish_interrupted_load(warehouse: Namespace) -> None:
    """Write the audit rows for a load that was interrupted after its merge."""
    if warehouse.latest().notes.get("load_step") == MERGED:
        record_loads(warehouse)


def load_years(
    warehouse: Namespace,
    landing: Landing,
    run_date: date,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Stage and record years (default all) without building models; return each year's outcome."""
    stage_changed_years(warehouse, landing, run_date, years)
    record_loads(warehouse)
    return warehouse.read(YEAR_OUTCOMES)


def import_load_log(warehouse: Namespace, load_log: DataFrame) -> None:
    """Import the audit rows of earlier loads, including their watermarks."""
    with warehouse.publishing() as draft:
        draft.replace(LOAD_LOG, load_log)


def backfill_deliveries(
    warehouse: Namespace, delivered: DataFrame, category_map: DataFrame
) -> None:
    """Merge the rows of any number of earlier runs in a single pass, without quality checks."""
    with warehouse.publishing() as draft:
        merge_run(draft, Run(HISTORY, delivered), category_map)


def stage_changed_years(
    warehouse: Namespace,
    landing: Landing,
    run_date: date,
    years: Sequence[int] | None = None,
) -> None:
    """Truncate staging, then land and stage the delta of each changed, fully extracted year.

    All years are processed in one query, and one year's failure doesn't affect the others.
    """
    notes = {"load_date": run_date.isoformat(), "load_start": _current_epoch_string()}
    with warehouse.publishing(load_step=STARTED, **notes) as draft:
        draft.clear(STAGING)
        if draft.notes.get("load_step") == STAGED:
            _drop_lake_partitions(
                draft, draft.notes["load_date"], _list_loaded_years(draft)
            )

    with warehouse.publishing(load_step=STAGED) as draft:
        year_states = get_year_load_states(
            landing.read("layers"), draft.read(LOAD_LOG), years
        )
        pulls = year_states.join(
            get_expected_rows_per_pull(landing.read("counts")), "feed_year", "left"
        )
        pulls = materialize(pulls, "pulls")
        pages = materialize(
            get_latest_valid_pages(landing.read("pages"), pulls), "pages"
        )

        draft.replace(YEAR_OUTCOMES, _compute_year_outcomes(pulls, pages))
        loaded_years = _list_loaded_years(draft)
        loaded_pages = pages.where(col("feed_year").isin(loaded_years))
        features = loaded_pages.withColumn("feature", explode("delta"))
        delta = features.select(
            "feed_year", *extract_request_columns(list(REQUEST_SCHEMA))
        )
        _drop_lake_partitions(draft, run_date, loaded_years)
        lake.write_to_lake(draft, delta.withColumn("run_date", lit(run_date)))
        lake.append_to_staging(draft, run_date, loaded_years)


def record_loads(warehouse: Namespace) -> None:
    """Append an audit row for each year of the staged load, using only persisted state.

    ``pq_path`` is the lake folder containing the year's delta, or null if the delta was empty.
    """
    with warehouse.publishing(load_step=RECORDED) as draft:
        start, end = (
            lit(timestamp).cast("decimal(20,9)")
            for timestamp in (draft.notes["load_start"], _current_epoch_string())
        )
        partition_paths, path = draft.partitions(lake.LAKE), lit(None)
        for year in _list_loaded_years(draft):
            partition_path = partition_paths.get(
                lake.LAKE.partition(draft.notes["load_date"], year)
            )
            path = when(col("feed_year") == year, partition_path).otherwise(path)
        audit_columns = {
            "job_start": start,
            "job_end": end,
            "job_runtime": end - start,
            "pq_path": path,
        }
        draft.append(LOAD_LOG, _read_loaded_outcomes(draft).withColumns(audit_columns))


def get_latest_valid_pages(fetches: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return the latest valid fetch per page for pulls marked ``needs_load``, with the pull's year.

    Only those pulls' fetches are parsed, and only a page's ``page_rows`` and the features of its
    ``delta`` are shuffled.
    """
    pulls_to_load = pulls.where("needs_load").select("pull_id", "feed_year", "cutoff")
    parsed = with_features(
        join_lookup(fetches.drop("feed_year"), pulls_to_load, ["pull_id"]),
        list(REQUEST_SCHEMA),
    )
    delta = F.filter(
        "features", lambda feature: is_in_delta(partial(feature_value, feature))
    )
    page = struct(
        "feed_year", size("features").alias("page_rows"), delta.alias("delta")
    )
    valid_fetches = parsed.where("features is not null").select(
        *PAGE_KEY, "fetch_id", page.alias("page")
    )
    latest_pages = valid_fetches.groupBy(*PAGE_KEY).agg(
        max_by("page", "fetch_id").alias("page")
    )
    return latest_pages.selectExpr(
        "pull_id", "page.*", "size(page.delta) as delta_rows"
    )


def _compute_year_outcomes(pulls: DataFrame, pages: DataFrame) -> DataFrame:
    """Derive each year's outcome from its state in ``pulls`` (one null-pull row if it has no pulls)."""
    received_counts = pages.groupBy("pull_id").agg(
        F.sum("page_rows").alias("received_rows"),
        F.sum("delta_rows").alias("delta_rows"),
    )
    count_mismatch = "pull_id is not null and expected_rows is distinct from zeroifnull(received_rows)"
    outcome = (
        when(col("data_last_edit_date").isNull(), "failed")
        .when(~col("needs_load"), "skipped")
        .when(col("has_bad_pull"), "failed")
        .otherwise("loaded")
    )
    return (
        pulls.join(received_counts, "pull_id", "left")
        .groupBy(
            "feed_year",
            "max_record_cnt",
            "data_last_edit_date",
            "watermark",
            "needs_load",
        )
        .agg(
            expr(f"bool_or({count_mismatch}) as has_bad_pull"),
            F.sum("delta_rows").alias("delta_rows"),
        )
        .withColumn("outcome", outcome)
        .selectExpr(
            "*",
            "watermark as prior_watermark",
            "if(outcome = 'loaded', zeroifnull(delta_rows), null) as record_cnt",
            "if(outcome = 'loaded', data_last_edit_date, watermark) as new_watermark",
        )
    )


def _read_loaded_outcomes(release: Release) -> DataFrame:
    return release.read(YEAR_OUTCOMES).where("outcome = 'loaded'")


def _list_loaded_years(release: Release) -> list[int]:
    return [row.feed_year for row in _read_loaded_outcomes(release).collect()]


def _drop_lake_partitions(
    draft: Draft, run_date: date | str, years: Sequence[int]
) -> None:
    draft.drop_partitions(
        lake.LAKE, [lake.LAKE.partition(run_date, year) for year in years]
    )


def _current_epoch_string() -> str:
    return f"{time.time():.6f}"
