"""Scheduler entry point: extract the changed years, then load them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from casemart.plans import load
from casemart.plans.extract import extract
from casemart.sources.landing import Landing
from casemart.sources.service import FeatureService, FetchPolicy
from casemart.storage.namespace import Namespace

_EXTRACTS_DONE_KEY = "extracts_done"


def extract_and_load(
    warehouse: Namespace,
    landing_root: str,
    service: FeatureService,
    years: Sequence[int],
    category_map: DataFrame,
    run_date: date,
    policy: FetchPolicy = FetchPolicy(),
) -> bool:
    """Extract, stage, validate and merge changes. Returns False if a quality check blocked the run.

    Always pass the same ``landing_root``, and don't share it with another namespace. If responses
    are missing, the complete years are loaded, and a same-day retry fetches only what is missing.
    Any other call starts a new landing zone, and so reads the source's current state.
    """
    load.finish_interrupted_load(warehouse)
    extract_number = warehouse.latest().notes.get(_EXTRACTS_DONE_KEY, 0) + 1
    landing = Landing(
        warehouse.spark, f"{landing_root}/{run_date}/{extract_number:06d}"
    )
    missing_responses = extract(
        landing, service, years, warehouse.read(load.LOAD_LOG), policy
    )
    accepted = load.run_load(warehouse, landing, category_map, run_date, years)
    if not (accepted and missing_responses):
        warehouse.note(**{_EXTRACTS_DONE_KEY: extract_number})
    return accepted
