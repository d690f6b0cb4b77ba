"""Tests for the shuffle and write volume of warehouse jobs. All requests are synthetic."""

from datetime import date

import duckdb
import pytest

from casemart.models.dates import DIM_CASE_DATES
from casemart.models.facts import FACT_CASES
from casemart.models.geography import DIM_GEOGRAPHY
from casemart.models.report import MONTHLY_REPORT
from casemart.models.staging import Run
from casemart.operators import key_sets, skew
from casemart.plans import corrections, incremental_build, journal
from casemart.plans.category_upkeep import CATEGORY_LIST
from casemart.plans.incremental_build import (
    read_case_details,
    merge_runs_sequentially,
    merge_run,
)
from casemart.storage.namespace import Namespace, Release
from tests.support.plans import as_if_large, recording_stages
from tests.support.rows import (
    UNMAPPED_CATEGORY,
    bag,
    collect_as_dict,
    closed,
    frame,
    to_multiset,
    make_request,
    requests,
)

NUM_CASES = 2000
HISTORY = [closed(case_id, case_id) for case_id in range(NUM_CASES)]
JANUARY, JUNE = date(2023, 1, 1), date(2023, 6, 1)


@pytest.fixture(params=[skew.BROADCAST_ROWS, -1], ids=["few keys", "many keys"])
def large(request, spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", request.param)
    with as_if_large(spark):
        yield


@pytest.fixture
def merge(spark, warehouse, category_map):
    def merge_rows(run_date: date | None, *rows: dict) -> Release:
        return merge_runs_sequentially(
            warehouse,
            [Run.of(requests(spark, *rows), run_date)],
            merge_run,
            category_map,
        )

    return merge_rows


def count_shuffled_rows(stages: list) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)


def test_compaction_and_restore_shuffle_only_ids_of_single_row_cases(
    spark, warehouse, category_map, merge, large
):
    stale_rows = [
        make_request(1),
        make_request(2, coord_x=5.0),
        make_request(3, **UNMAPPED_CATEGORY),
        HISTORY[4],
    ]
    merge(None, *HISTORY, *stale_rows, make_request(None), make_request(None))
    merge(JUNE, make_request(5))
    warehouse.publish(CATEGORY_LIST, category_map)
    restored = Namespace.scratch(spark)
    with recording_stages(spark) as stages:
        journal.compact_expired(warehouse, retention_days=30)
        corrections.restore_from_lake(restored, warehouse.latest())

    assert restored.read(journal.JOURNAL).count() == NUM_CASES + 5
    assert restored.read(FACT_CASES).count() == NUM_CASES
    for table in incremental_build.TABLES:
        assert bag(restored.read(table)) == bag(warehouse.read(table)), table.name
    assert 0 < count_shuffled_rows(stages) < 2.5 * NUM_CASES


def test_run_does_not_shuffle_existing_cases(spark, merge, large):
    merge(None, *HISTORY)
    with recording_stages(spark) as stages:
        release = merge(JANUARY, make_request(7), make_request(NUM_CASES))

    expected_statuses = dict.fromkeys(range(NUM_CASES), 0) | {7: 1, NUM_CASES: 1}
    assert (
        collect_as_dict(read_case_details(release), "case_id", "case_status")
        == expected_statuses
    )
    assert collect_as_dict(release.read(MONTHLY_REPORT), "open_year", "rec_count") == {
        2022: NUM_CASES + 1
    }
    assert 0 < count_shuffled_rows(stages) < NUM_CASES / 10


def test_saturated_bloom_filter_does_not_affect_results(spark, monkeypatch, large):
    def make_ids_df(values):
        return frame(spark, {"id": "bigint"}, ({"id": value} for value in values))

    monkeypatch.setattr(key_sets, "_SIEVE_WORDS", 2)
    matched_ids = [*range(0, 120, 2), 0]
    unmatched_ids = [*range(1, 120, 2), 1, None]
    key_set = key_sets.KeySet.of(make_ids_df([*matched_ids, None, 500]))
    df = make_ids_df(matched_ids + unmatched_ids)
    assert bag(key_set.matching(df)) == to_multiset(*zip(matched_ids))
    assert bag(key_set.others(df)) == to_multiset(*zip(unmatched_ids))


@pytest.mark.parametrize("day", [None, JANUARY], ids=["history", "dated run"])
def test_rerun_rewrites_only_changed_partitions(merge, day):
    null_date_row = make_request(1, open_datetime=None)
    initial, rerun = (merge(day, null_date_row, closed(2, 5)) for _ in range(2))
    updated = merge(day, null_date_row, closed(2, 9), make_request(3))

    for table in (FACT_CASES, DIM_CASE_DATES):
        assert rerun.folders(table) == initial.folders(table)
        reused_paths = set(initial.folders(table)) & set(updated.folders(table))
        assert reused_paths == {initial.partitions(table)[table.partition(None)]}
    assert collect_as_dict(
        read_case_details(updated), "case_id", "duration_minutes"
    ) == {1: None, 2: 9, 3: None}
    assert collect_as_dict(updated.read(MONTHLY_REPORT), "open_year", "rec_count") == {
        None: 1,
        2022: 2,
    }


def test_run_does_not_shuffle_existing_locations(spark, merge, large):
    merge(
        None,
        *(
            make_request(case_id, coord_x=float(case_id))
            for case_id in range(NUM_CASES)
        ),
    )
    with recording_stages(spark) as stages:
        release = merge(
            JANUARY, make_request(1, coord_x=7.0), make_request(2, coord_x=-7.0)
        )

    assert bag(release.read(DIM_GEOGRAPHY), "coord_x") == to_multiset(
        *zip([-7, *range(NUM_CASES)])
    )
    assert 0 < count_shuffled_rows(stages) < NUM_CASES / 10


def test_rewritten_tables_compress_keys_below_their_string_length(merge):
    release = merge(None, *HISTORY)
    for table in (FACT_CASES, DIM_CASE_DATES):
        (path,) = release.folders(table)
        column_chunks = duckdb.sql(
            f"from parquet_metadata('{path.removeprefix('file:')}/*.parquet')"
        )
        key_chunks = column_chunks.filter("path_in_schema = 'date_id'")
        assert (
            key_chunks.sum("total_compressed_size").fetchall()[0][0] < 24 * NUM_CASES
        ), table.name
