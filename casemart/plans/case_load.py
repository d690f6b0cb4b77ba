"""Load a backlog of delivered runs into a case table in resumable steps.

Each step's writes are published atomically with a checkpoint in the release notes. A restart needs
only that checkpoint to resume from the next step without repeating completed ones.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from casemart.operators.versions import get_latest_per_case
from casemart.schemas import LANDED_REQUEST_SCHEMA
from casemart.storage.namespace import Draft, Namespace, Table
from casemart.storage.scratch import materialize

DELIVERY_KEY = ["run_date", "feed_year"]

STAGED_RUN = Table("staged_run", LANDED_REQUEST_SCHEMA)
LOADED_CASES = Table(
    "loaded_cases", LANDED_REQUEST_SCHEMA, key=["case_id"], partition_by=["feed_year"]
)
RUN_AUDIT = Table(
    "run_audit", {"run_date": "date", "feed_year": "bigint", "record_cnt": "bigint"}
)

Step = Callable[[Draft, DataFrame], None]


def stage(draft: Draft, batch: DataFrame) -> None:
    """Overwrite the staging table with the run's rows."""
    draft.replace(STAGED_RUN, batch)


def publish(draft: Draft, _batch: DataFrame) -> None:
    """Upsert the staged cases."""
    cases = get_latest_per_case(draft.read(STAGED_RUN), list(LANDED_REQUEST_SCHEMA))
    draft.upsert(LOADED_CASES, materialize(cases, "cases"))


def audit(draft: Draft, _batch: DataFrame) -> None:
    """Record the staged run's row count per feed year."""
    counts = (
        draft.read(STAGED_RUN)
        .groupBy(*DELIVERY_KEY)
        .agg(count("*").alias("record_cnt"))
    )
    draft.append(RUN_AUDIT, counts)


STEPS = (stage, publish, audit)


def load_runs(
    warehouse: Namespace,
    runs: Mapping[date, DataFrame],
    stop_after: tuple[date, Step] | None = None,
) -> None:
    """Execute pending steps in run order. Use ``stop_after`` to stop early, e.g. for maintenance."""
    metadata = warehouse.latest().notes
    last_completed = (
        metadata.get("case_load_run", ""),
        metadata.get("case_load_step", 0),
    )
    for run_date in sorted(runs):
        for step_index, step in enumerate(STEPS):
            if (run_date.isoformat(), step_index) > last_completed:
                checkpoint = {
                    "case_load_run": run_date.isoformat(),
                    "case_load_step": step_index,
                }
                with warehouse.publishing(**checkpoint) as draft:
                    step(draft, runs[run_date])
            if (run_date, step) == stop_after:
                return
