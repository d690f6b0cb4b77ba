"""Tests for extraction from the feature service, using a fake with synthetic responses."""

import io
import json
import re
import sys
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

from casemart.models.facts import FACT_CASES
from casemart.plans import extract, load, schedule
from casemart.schemas import LOAD_LOG_SCHEMA
from casemart.sources.landing import Landing
from casemart.sources.service import Connection, FeatureService, FetchPolicy
from tests.support.rows import (
    NOON,
    bag,
    collect_as_dict,
    frame,
    meta_json,
    millis,
    page_json,
    make_request,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL_TEMPLATE = "https://requests.invalid/{year}"
POLICY = FetchPolicy(
    connections=2, requests_per_second=1000, attempts=3, backoff_seconds=0.001
)
LAST_EDITED_AT = NOON + timedelta(days=1)
RECORDS = [make_request(case_id) for case_id in range(5)]
METADATA = meta_json(LAST_EDITED_AT, 2)
PAGES = {offset: page_json(*RECORDS[offset : offset + 2]) for offset in (0, 2, 4)}


@dataclass(frozen=True)
class FakeUrlOpener:
    """Fake URL opener that serves the same five records for every year.

    Raises an HTTP 503 error for URLs that match the ``broken`` regex.
    """

    broken: str | None = None

    def __call__(self, url: str, timeout: float) -> io.BytesIO:
        if self.broken and re.search(self.broken, url):
            raise HTTPError(url, 503, "Unavailable", None, None)
        params = dict(parse_qsl(urlsplit(url).query))
        if "where" not in params:
            return io.BytesIO(METADATA.encode())
        if "returnCountOnly" in params:
            return io.BytesIO(json.dumps({"count": len(RECORDS)}).encode())
        return io.BytesIO(PAGES[int(params["resultOffset"])].encode())


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"))


def test_extract_skips_unchanged_years_and_retries_only_failed_pages(
    spark, warehouse, landing
):
    log_entry = {
        "feed_year": 2021,
        "data_last_edit_date": Decimal(millis(LAST_EDITED_AT)),
    }
    load.import_load_log(warehouse, frame(spark, LOAD_LOG_SCHEMA, [log_entry]))

    def extract_and_load(opener: FakeUrlOpener):
        service = FeatureService(URL_TEMPLATE, open_url=opener)
        load_log = warehouse.read(load.LOAD_LOG)
        extract.extract(landing, service, [2021, 2022], load_log, POLICY)
        outcomes = load.load_years(warehouse, landing, date(2023, 8, 1))
        fetch_counts = bag(landing.read("pages"), "feed_year", "result_offset")
        return collect_as_dict(outcomes, "feed_year", "outcome"), fetch_counts

    assert extract_and_load(FakeUrlOpener(broken="resultOffset=2")) == (
        {2021: "skipped", 2022: "failed"},
        {(2022, 0): 1, (2022, 2): 3, (2022, 4): 1},
    )
    assert extract_and_load(FakeUrlOpener()) == (
        {2021: "skipped", 2022: "loaded"},
        {(2022, 0): 1, (2022, 2): 4, (2022, 4): 1},
    )
    assert set(bag(landing.read("pages"), "fetch_id").values()) == {1}


def test_scheduled_job_retries_failed_metadata_and_count_requests(
    warehouse, tmp_path, category_map
):
    def run_job(opener: FakeUrlOpener) -> list[str]:
        service = FeatureService(URL_TEMPLATE, open_url=opener)
        landing_root = str(tmp_path / "landing")
        years = [2020, 2021, 2022]
        run_date = date(2023, 8, 1)
        assert schedule.extract_and_load(
            warehouse, landing_root, service, years, category_map, run_date, POLICY
        )
        outcomes = collect_as_dict(
            warehouse.read(load.YEAR_OUTCOMES), "feed_year", "outcome"
        )
        return [outcomes[year] for year in years]

    assert run_job(FakeUrlOpener(broken=r"2020\?|2021.*returnCountOnly")) == [
        "failed",
        "failed",
        "loaded",
    ]
    assert run_job(FakeUrlOpener(broken="/2022")) == ["loaded", "loaded", "skipped"]
    assert len(list(tmp_path.glob("landing/*/*"))) == 1
    assert run_job(FakeUrlOpener()) == ["skipped"] * 3
    assert len(list(tmp_path.glob("landing/*/*"))) == 2
    assert warehouse.read(FACT_CASES).count() == len(RECORDS)


def test_year_interrupted_before_count_is_treated_as_failed_not_empty(
    warehouse, landing
):
    class InterruptedService(FeatureService):
        def count(self, request):
            raise InterruptedError

    service = InterruptedService(URL_TEMPLATE, open_url=FakeUrlOpener())
    load_log = warehouse.read(load.LOAD_LOG)
    with pytest.raises(PythonException):
        extract.extract(landing, service, [2022], load_log, POLICY)
    assert bag(load.load_years(warehouse, landing, date(2023, 8, 1)), "outcome") == {
        ("failed",): 1
    }


def test_page_query_selects_records_opened_or_updated_after_cutoff():
    def echo_url(url: str, timeout: float) -> io.BytesIO:
        return io.BytesIO(url.encode())

    page = {
        "feed_year": 2022,
        "cutoff_text": "2023-07-01 00:13:05",
        "result_offset": 40,
    }
    url = urlsplit(FeatureService(URL_TEMPLATE, open_url=echo_url).page(page))
    params = dict(parse_qsl(url.query))
    cutoff_sql = "TIMESTAMP '2023-07-01 00:13:05'"
    assert url.path == "/2022/query"
    assert (
        params["where"]
        == f"OPENEDDATETIME > {cutoff_sql} OR LastUpdateDate > {cutoff_sql}"
    )
    assert (params["resultOffset"], params["orderByFields"]) == ("40", "OBJECTID")


def test_connection_retries_until_page_is_complete_and_respects_its_rate_limit():
    responses = [
        None,
        PAGES[0][:-3],
        '{"error": {}}',
        PAGES[4],
        PAGES[0],
        "never asked for",
    ]
    policy = FetchPolicy(
        connections=4, requests_per_second=100, attempts=9, backoff_seconds=0
    )
    connection = Connection(lambda request: responses[request["attempt"]], policy)
    attempts = list(connection.attempts({"expected_rows": 2}))
    assert [attempt["body"] for attempt in attempts] == responses[:5]
    for previous, current in pairwise(attempt["fetched_at"] for attempt in attempts):
        assert current - previous >= timedelta(milliseconds=35)
