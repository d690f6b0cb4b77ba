"""Tests for parsing feed responses. The malformed responses are synthetic."""

import json

from casemart.feed.documents import flatten_page_records
from casemart.feed.pulls import plan_pages, find_failed_fetches
from casemart.schemas import PAGE_RESPONSE_SCHEMA, REQUEST_SCHEMA
from tests.support.rows import (
    NOON,
    bag,
    collect_as_dict,
    closed,
    frame,
    page_json,
    make_request,
)

PAGE = page_json(make_request(1), make_request(2))


def make_fetches_df(spark, *bodies):
    """Build a DataFrame with one fetch per response body, each at a distinct page offset."""
    defaults = {"pull_id": 1, "feed_year": 2022, "fetched_at": NOON}
    rows = (
        defaults | {"fetch_id": n, "result_offset": n, "page_json": body}
        for n, body in enumerate(bodies)
    )
    return frame(spark, PAGE_RESPONSE_SCHEMA, rows)


def test_records_round_trip_through_json(spark):
    expected = [
        closed(
            2**62,
            5,
            title=' "a"\\\n\U0001f6a7',
            open_datetime=NOON.replace(microsecond=7000),
        ),
        dict.fromkeys(REQUEST_SCHEMA),
    ]
    records = flatten_page_records(
        make_fetches_df(spark, page_json(*expected, indent=3))
    ).orderBy("feature_index")
    assert [
        row.asDict() for row in records.select(*REQUEST_SCHEMA).collect()
    ] == expected


def test_malformed_values_become_null_without_dropping_records(spark):
    features = [
        {
            "attributes": {"CASEID": 1, "XCOORD": "n/a", "OTHER": [1]},
            "geometry": {"x": 2},
        },
        {"geometry": "unknown", "attributes": {"CASEID": 2, "XCOORD": 3}},
        {
            "attributes": {"CASEID": {"a": 1}, "caseid": 3, "XCOORD": 4},
            "geometry": None,
        },
        None,
        7,
    ]
    records = flatten_page_records(
        make_fetches_df(spark, json.dumps({"features": features}))
    )
    assert set(bag(records, "feature_index", "case_id", "coord_x", "geometry_x")) == {
        (0, 1, None, 2.0),
        (1, 2, 3.0, None),
        (2, None, 4.0, None),
        (3, None, None, None),
        (4, None, None, None),
    }


def test_only_decimal_numbers_are_parsed_as_coordinates(spark):
    expected = {
        "12d": None,
        "1f": None,
        "nan": None,
        "-Infinity": None,
        "0x1p3": None,
        "1e": None,
    }
    expected |= {"": None, " -1.5e2 ": -150.0, ".5": 0.5, 7: 7.0}
    features = [{"geometry": {"x": value}} for value in expected]
    records = flatten_page_records(
        make_fetches_df(spark, json.dumps({"features": features}))
    )
    assert collect_as_dict(records, "feature_index", "geometry_x") == dict(
        enumerate(expected.values())
    )


def test_invalid_responses_yield_no_records_and_are_classified_by_reason(spark):
    expected_reasons = {
        None: "empty",
        "": "empty",
        " ": "not_json",
        PAGE[:-1]: "not_json",
        PAGE + "}": "not_json",
        PAGE + PAGE: "not_json",
        PAGE + '],"sealed":true} junk': "not_json",
        PAGE + '],"other":[null': "not_json",
        'null],"body":[' + PAGE: "not_json",
        PAGE + ']},"other":{"list":[1': "not_json",
        PAGE + "]}}": "not_json",
        f"{PAGE},{PAGE}": "not_json",
        PAGE.replace('"', "'"): "not_json",
        '{"features": [{"geometry": {"x": NaN}}]}': "not_json",
        "<html>Bad gateway</html>": "not_json",
        '{"error": {"code": 504}}': "service_error",
        '{"error": {}}': "service_error",
        '{"error": "busy"}': "no_features",
        '{"features": null}': "no_features",
        '{"features": {}}': "no_features",
        '{"features": "[]"}': "no_features",
        f"[{PAGE}]": "no_features",
        "null": "no_features",
    }
    fetches_df = make_fetches_df(spark, *expected_reasons)
    assert (
        collect_as_dict(find_failed_fetches(fetches_df), "page_json", "reason")
        == expected_reasons
    )
    assert flatten_page_records(fetches_df).isEmpty()


def test_large_pull_is_paginated_without_gaps_or_overlaps(spark):
    pull = {"pull_id": 1, "expected_rows": 175_001, "max_record_cnt": 7}
    pages = plan_pages(frame(spark, dict.fromkeys(pull, "bigint"), [pull]))
    expected = dict.fromkeys(range(0, 175_000, 7), 7) | {175_000: 1}
    assert collect_as_dict(pages, "result_offset", "expected_rows") == expected
