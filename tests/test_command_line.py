"""Tests for CLI commands, invoked as a scheduler would invoke them."""

import json

import pytest

from casemart.command_line import EXIT_BLOCKED, EXIT_INCOMPLETE, main
from casemart.models.facts import FACT_CASES
from casemart.models.report import MONTHLY_REPORT
from casemart.plans.category_upkeep import CATEGORY_LIST, LINE_QUARANTINE
from casemart.sources.landing import Landing
from casemart.storage.namespace import PRODUCTION, Namespace
from casemart.streaming.cases import CURRENT_CASES
from tests.support.rows import bag, collect_as_dict, closed, make_request, requests

# Synthetic category mapping with one malformed line per error type.
CATEGORY_CSV = """subject_name,reason_name,type_name,title,std_type_name,std_title,source\r
Streets,Repair,Pothole,Pothole,"Hole, in street",Hole,\r
Streets,Repair,"Unclosed,Pothole,Hole,Hole,

Streets,Repair,Short
Streets,,Pothole,Pothole,Hole,Hole,App
"""


@pytest.fixture
def command(warehouse, tmp_path):
    """Return a function that runs a CLI command against the test warehouse."""
    warehouse_args = ["--warehouse", tmp_path / "warehouse"]
    return lambda name, *args: main([name, *map(str, [*warehouse_args, *args])])


@pytest.fixture
def stored(spark, tmp_path):
    def write_requests(name: str, *rows: dict) -> str:
        requests(spark, *rows).write.parquet(str(tmp_path / name), mode="append")
        return str(tmp_path / name)

    return write_requests


@pytest.mark.parametrize("build", ["rebuild", "merge"])
def test_builds_and_exports_report_from_csv_and_requests(
    spark, warehouse, tmp_path, command, stored, build
):
    valid_path = stored("good", make_request(1), make_request(2))
    invalid_path = stored("bad", make_request(3, case_status=9))
    with pytest.raises(SystemExit, match="no category list"):
        command(build, "--requests", valid_path)

    (tmp_path / "list.csv").write_text(CATEGORY_CSV)
    assert command("categories", "--csv", tmp_path / "list.csv") == 0
    assert collect_as_dict(warehouse.read(LINE_QUARANTINE), "line_no", "reason") == {
        3: "broken_quoting",
        5: "wrong_field_count",
        6: "missing_name",
    }

    assert command(build, "--requests", valid_path) == 0
    assert command(build, "--requests", invalid_path) == EXIT_BLOCKED
    assert command("maintain") == 0
    command(
        "sql",
        "select type_name, rec_count from monthly_report",
        "--output",
        tmp_path / "out",
    )
    assert bag(spark.read.parquet(str(tmp_path / "out"))) == {("Hole, in street", 2): 1}


def test_replay_rollback_and_restore(
    spark, warehouse, tmp_path, category_map, command, stored
):
    def read_statuses(target: str = PRODUCTION) -> dict:
        facts_df = Namespace(spark, str(tmp_path / "warehouse"), target).read(
            FACT_CASES
        )
        return collect_as_dict(facts_df, "case_id", "case_status")

    warehouse.publish(CATEGORY_LIST, category_map)
    first_args = [
        "--requests",
        stored("first", make_request(1), make_request(2)),
        "--run-date",
        "2023-01-01",
    ]
    second_args = [
        "--requests",
        stored("second", closed(1, 5), make_request(3, case_status=9)),
    ]
    second_args += ["--run-date", "2023-02-01"]
    assert (command("merge", *first_args), command("merge", *second_args)) == (
        0,
        EXIT_BLOCKED,
    )
    assert command("replay", *second_args) == 0
    assert read_statuses() == {1: 0, 2: 1}

    restore_args = ["--source", PRODUCTION, "--target", "restored"]
    assert command("restore", *restore_args) == 0
    with pytest.raises(ValueError, match="already has"):
        command("restore", *restore_args)
    assert command("rollback", "--target", "restored", "--run-date", "2023-02-01") == 0
    assert read_statuses("restored") == {1: 1, 2: 1}

    with warehouse.publishing() as draft:
        draft.clear(FACT_CASES)
    assert command("restore") == 0
    assert read_statuses() == {1: 0, 2: 1}


def test_builds_dashboard_from_stored_history(
    spark, warehouse, tmp_path, category_map, command, stored
):
    warehouse.publish(CATEGORY_LIST, category_map)
    changes_df = requests(spark, make_request(2)).selectExpr(
        "*", "date'2023-01-01' as run_date"
    )
    changes_df.write.parquet(str(tmp_path / "changes"))
    history_args = [
        "--requests",
        stored("history", make_request(1)),
        "--changes",
        tmp_path / "changes",
    ]
    assert (command("history", *history_args), command("rebuild")) == (0, 0)
    assert bag(warehouse.read(MONTHLY_REPORT), "rec_count") == {(2,): 1}
    assert command("dashboard", "--output", tmp_path / "panels") == 0
    assert bag(spark.read.parquet(str(tmp_path / "panels")), "rec_count") == {(2,): 6}


def test_scheduled_run_exits_incomplete_when_api_is_unreachable(
    warehouse, tmp_path, category_map, command
):
    warehouse.publish(CATEGORY_LIST, category_map)
    options = [
        "--layer-url",
        f"{tmp_path.as_uri()}/{{year}}",
        "--years",
        2022,
        "--attempts",
        1,
    ]
    assert (
        command("run", "--landing", tmp_path / "landing", *options) == EXIT_INCOMPLETE
    )


def test_extract_records_error_when_api_is_unreachable(spark, tmp_path, command):
    unreachable_url = f"{tmp_path.as_uri()}/{{year}}"
    landing = Landing(spark, str(tmp_path / "landing"))
    options = ["--layer-url", unreachable_url, "--years", 2022, "--attempts", 1]
    assert command("extract", "--landing", landing.path, *options) == EXIT_INCOMPLETE
    assert "error" in json.loads(landing.read("layers").first().meta_json)
    assert landing.read("pages").isEmpty()


def test_stream_processes_available_files(warehouse, tmp_path, command, stored):
    stored("raw_requests.parquet", closed(1, 5))
    stored("request_changes.parquet", make_request(1), make_request(2))
    assert command("stream", "case_upsert", "--data", tmp_path) == 0
    assert collect_as_dict(warehouse.read(CURRENT_CASES), "case_id", "case_status") == {
        1: 0,
        2: 1,
    }


def test_queries_can_be_listed_and_shown(spark, data_dirs, capsys):
    assert main(["list"]) == 0
    assert "top_categories: The largest subject" in capsys.readouterr().out
    assert main(["query", "check_status_values", "--data", data_dirs["odd"]]) == 0
    assert "2023-03-02" in capsys.readouterr().out
