"""Test streaming jobs with restarts, replayed micro-batches and out-of-order rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from casemart.sources.inputs import TABLE_SCHEMAS, Inputs
from casemart.specifications import load_specifications
from casemart.storage.namespace import Draft, Namespace
from casemart.streaming import activity, cases, pages
from casemart.streaming.jobs import STREAM_JOBS
from casemart.streaming.runner import read_input_stream, run_available_now, replayed
from tests.support.comparing import assert_same_rows, connect_duckdb
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.rows import (
    NOON,
    make_arrow_table,
    bag,
    collect_as_dict,
    frame,
    make_request,
    requests,
)

SINK_TABLES = {
    "page_ingest": pages.FEED_RECORDS,
    "pull_completion": pages.COMPLETED_PULLS,
    "case_upsert": cases.CURRENT_CASES,
    "monthly_report": cases.LIVE_REPORT,
    "status_transitions": cases.STATUS_TRANSITIONS,
    "new_category_alerts": activity.CATEGORY_ALERTS,
    "sliding_volume": activity.ROLLING_VOLUME,
    "location_sessions": activity.LOCATION_SESSIONS,
}
STREAMING_SOURCES = ["request_changes", "feed_counts", "feed_pages"]


def run_with_a_stop(spark, base_dir: Path, job: str) -> Namespace:
    """Process a third of the rows, delete that batch's checkpoint commit, then restart with the rest."""
    inputs = Inputs(spark, str(base_dir))
    tables = generate_edge_case_tables()

    def write_input_file(table: str, file_index: int, rows: list[dict]) -> None:
        Path(inputs.path(table)).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[table], rows),
            f"{inputs.path(table)}/{file_index}.parquet",
        )

    def process_chunks(*chunk_indices: int) -> Namespace:
        for table in STREAMING_SOURCES:
            for chunk_index in chunk_indices:
                write_input_file(table, chunk_index, tables[table][chunk_index::3])
        warehouse = Namespace(spark, str(base_dir / "warehouse"))
        run_available_now(
            STREAM_JOBS[job](
                warehouse, inputs, lambda table: read_input_stream(inputs, table, 1)
            )
        )
        return warehouse

    for table in STREAMING_SOURCES:
        Random(5).shuffle(tables[table])
    for table in ("raw_requests", "category_map"):
        write_input_file(table, 0, tables[table])
    process_chunks(0)
    commit_files = list(base_dir.glob("warehouse/*/_checkpoints/*/commits/*0*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    return process_chunks(1, 2)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(run_with_a_stop, spark, tmp_path_factory.mktemp(job), job)
            for job in STREAM_JOBS
        }


def assert_table_matches_specification(df, query_name: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the query's specification on their shared columns."""
    expected = (
        connect_duckdb(data_dir)
        .sql(load_specifications()[query_name].sql)
        .to_arrow_table()
    )
    shared_columns = [name for name in expected.column_names if name in df.columns]
    assert_same_rows(
        df.select(shared_columns).toArrow(), expected.select(shared_columns)
    )


def test_ingest_quarantines_each_bad_fetch_once(finished, data_dirs):
    quarantine_df = finished["page_ingest"].result().read(pages.BAD_FETCHES)
    assert_table_matches_specification(
        quarantine_df, "feed_page_quarantine", data_dirs["odd"]
    )


def test_job_fails_when_checkpoint_is_lost(spark, warehouse, data_dirs):
    with warehouse.publishing(**{f"{cases.STATUS_TRANSITIONS.name}_batch": 7}):
        pass
    changes_stream = replayed(Inputs(spark, data_dirs["odd"]), "request_changes")
    with pytest.raises(
        StreamingQueryException, match="at batch 7, but its checkpoint at 0"
    ):
        run_available_now(cases.track_status_transitions(warehouse, changes_stream))


@pytest.fixture
def batch(warehouse, monkeypatch):
    """Return a function that applies a micro-batch and returns one column of the recomputed rows, sorted."""
    original_exchange = Draft.exchange
    recomputed_rows = {}

    def spy_exchange(draft, table, stale_keys_df, new_df):
        recomputed_rows[table.name] = new_df.collect()
        original_exchange(draft, table, stale_keys_df, new_df)

    def apply_batch(process_batch, batch_df, table, column: str) -> list:
        with warehouse.publishing() as draft:
            process_batch(draft, batch_df)
        return sorted(row[column] for row in recomputed_rows[table.name])

    monkeypatch.setattr(Draft, "exchange", spy_exchange)
    return apply_batch


def at_hour(offset_hours: int):
    return NOON + timedelta(hours=offset_hours)


def test_new_case_at_hot_location_recomputes_only_adjacent_sessions(
    spark, warehouse, batch
):
    def apply_new_cases(*hours: int) -> list[int]:
        batch_df = requests(
            spark, *(make_request(hour, open_datetime=at_hour(hour)) for hour in hours)
        )
        return batch(
            activity.extend_sessions, batch_df, activity.LOCATION_SESSIONS, "case_count"
        )

    weekly_open_hours = [
        week * 168 + offset for week in range(2, 100) for offset in (0, 1)
    ]
    assert len(apply_new_cases(0, 23, 46, 86, *weekly_open_hours)) == 100
    assert apply_new_cases(66) == [5]
    assert apply_new_cases(110) == [1, 5]
    bursts = collect_as_dict(
        activity.read_bursts(warehouse.latest()), "first_open", "last_open"
    )
    assert len(bursts) == 99
    assert bursts[at_hour(0)] == at_hour(86)


def test_late_update_recomputes_only_adjacent_transitions(spark, warehouse, batch):
    def apply_updates(status_by_hour: dict[int, int]) -> list:
        rows = (
            make_request(
                1, last_update_datetime=at_hour(hour), case_status=status_by_hour[hour]
            )
            for hour in status_by_hour
        )
        table = cases.STATUS_TRANSITIONS
        return batch(
            cases.revise_transitions, requests(spark, *rows), table, "changed_at"
        )

    assert len(apply_updates({10 * n: n // 2 % 2 for n in range(100)})) == 49
    assert apply_updates({45: 1}) == [at_hour(45), at_hour(50)]
    assert apply_updates({55: 1}) == [at_hour(55)]
    transitions = collect_as_dict(
        warehouse.read(cases.STATUS_TRANSITIONS), "changed_at", "transition"
    )
    assert len(transitions) == 51
    adjacent_transitions = [
        transitions.get(at_hour(hour)) for hour in (40, 45, 50, 55, 60)
    ]
    assert adjacent_transitions == ["closed", "reopened", "closed", "reopened", None]


def test_pull_completion_time_is_recomputed_only_if_late_data_could_make_it_earlier(
    spark, warehouse, batch
):
    def apply_fetches(*fetches: dict) -> list:
        batch_df = frame(
            spark,
            pages.PULL_EVIDENCE.columns,
            ({"pull_id": 1} | row for row in fetches),
        )
        return batch(
            pages.assess_pulls, batch_df, pages.COMPLETED_PULLS, "completed_at"
        )

    def make_page(offset: int, row_count: int, hour: int) -> dict:
        return {
            "result_offset": offset,
            "page_rows": row_count,
            "fetched_at": at_hour(hour),
        }

    assert (
        apply_fetches(
            {"expected_rows": 4, "fetched_at": at_hour(0)}, make_page(0, 2, hour=1)
        )
        == []
    )
    assert apply_fetches(make_page(0, 2, hour=2), make_page(2, 1, hour=3)) == []
    assert collect_as_dict(
        warehouse.read(pages.PULL_PROGRESS), "pull_id", "landed_rows"
    ) == {1: 3}
    assert apply_fetches(make_page(2, 2, hour=6)) == [at_hour(6)]
    assert apply_fetches(make_page(2, 2, hour=7)) == []
    assert apply_fetches(make_page(2, 2, hour=4)) == [at_hour(4)]
    assert bag(warehouse.read(pages.COMPLETED_PULLS), "completed_at") == {
        (at_hour(4),): 1
    }
