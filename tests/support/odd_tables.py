"""Small synthetic tables of edge-case rows, including malformed text.

Values are sampled from short lists so that ties, duplicates and boundary values are common. The
data is skewed: one case, one location and one category each account for about a third of the rows.
"""

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from casemart.schemas import COORDINATE_COLUMNS
from tests.support import rows
from tests.support.rows import (
    CATEGORY_LIST,
    POTHOLE,
    entry,
    meta_json,
    millis,
    names,
    page_json,
)

_ERROR_RESPONSE = json.dumps({"error": {"code": 504, "message": "Timed out"}})
_INVALID_PAGES = [
    None,
    "",
    " ",
    "<html>",
    "[]",
    "null",
    '{"features": 3}',
    '{"count": 2}',
    _ERROR_RESPONSE,
]
_WATERMARK = datetime(2021, 12, 31, 23, 59, 59, 500_000)

# The first two collide on the same category ID, as do the last two.
_AMBIGUOUS_CATEGORIES = [
    names("a-b", "c", "d", "e"),
    names("a", "b-c", "d", "e"),
    names("Streets", None, "Pothole", "Pothole"),
    names("Streets", "_null_", "Pothole", "Pothole"),
]
_CATEGORY_NAMES = [
    *[POTHOLE] * 6,
    *[rows.SNOW, rows.POTHOLE_BY_APP] * 2,
    *_AMBIGUOUS_CATEGORIES,
    rows.UNMAPPED_CATEGORY,
    names(None, None, None, None),
    names("", "None", "nan", ""),
    names("streets", "Repair ", "Pothole ", 'Café, "deep"\n\U0001f6a7'),
    names("\U0001f6a7", "￿", None, "x"),
]
_TIMESTAMPS = [
    datetime(2020, 2, 29, 6),
    datetime(2020, 12, 15),
    datetime(2021, 1, 31, 23, 30),
    datetime(2021, 2, 1),
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 3, 14, 8),
    datetime(2021, 11, 7, 1, 30),
    datetime(2021, 12, 31, 23, 59, 59),
    datetime(2022, 6, 1, 12),
    datetime(2022, 12, 31),
]
_TIME_DELTAS = [
    timedelta(0),
    timedelta(milliseconds=1),
    timedelta(seconds=59, milliseconds=999),
    timedelta(hours=24),
    timedelta(hours=24, milliseconds=1),
    timedelta(minutes=2124),
    timedelta(days=30),
]
_EDGE_CASE_FLOATS = [None, 0.0, -0.0, math.nan, math.inf, -math.inf, -250.0, 200.0]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    history = [_generate_request(rng, [0, 0, 1, 1, None]) for _ in range(700)]
    incoming_rows = [
        _generate_request(rng, [0, 1, None]) for _ in range(150)
    ] + history[:40] * 2
    changes = [_generate_change_record(rng, row) for row in incoming_rows]
    changes.append(
        _generate_change_record(rng, rows.make_request(5, case_status=7))
        | {"run_date": date(2023, 3, 2)}
    )
    return {
        "raw_requests": history + history[:30] + [{}],
        "request_changes": changes,
        "load_log": _generate_load_log(rng) * 2,
        "category_map": [*CATEGORY_LIST, entry(_AMBIGUOUS_CATEGORIES[0], "Snow")],
        "category_edits": [
            CATEGORY_LIST[0],
            entry(rows.POTHOLE_BY_APP, "Pothole"),
            entry(rows.UNMAPPED_CATEGORY, "Tree", "Web"),
            entry(_AMBIGUOUS_CATEGORIES[1], "Other"),
            entry(names("Never", "yet", "asked", "for"), "Unused"),
        ],
        "category_csv": _generate_csv_lines(),
        "neighborhoods": _generate_neighborhoods(),
        **_generate_feed_tables(rng),
    }


def _generate_request(rng: Random, statuses: list) -> dict:
    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    opened_at = rng.choice(_TIMESTAMPS) + rng.choice(_TIME_DELTAS)
    duration = rng.choice(_TIME_DELTAS)
    coordinates = [1000.0, 2000.0, 0.00898315, 0.01796631]
    if rng.random() > 1 / 3:
        grid_x = rng.randrange(-3, 9)
        grid_y = rng.randrange(-3, 9)
        coordinates = [
            1000.0 + 30 * grid_x,
            2000.0 + 40 * grid_y,
            grid_x + 0.25,
            float(grid_y),
        ]
    for axis in range(len(coordinates)):
        if rng.random() < 0.05:
            coordinates[axis] = rng.choice(_EDGE_CASE_FLOATS)
    return {
        "case_id": maybe_null(7 if rng.random() < 1 / 3 else rng.randrange(-5, 500)),
        "object_id": maybe_null(rng.randrange(3)),
        "open_datetime": maybe_null(opened_at),
        "case_status": rng.choice(statuses),
        "closed_datetime": rng.choice(
            [*[opened_at + duration] * 5, opened_at - duration, rows.EPOCH, None]
        ),
        "last_update_datetime": maybe_null(
            rng.choice(_TIMESTAMPS) + rng.choice(_TIME_DELTAS[:2])
        ),
        **rng.choice(_CATEGORY_NAMES),
        **dict(zip(COORDINATE_COLUMNS, coordinates)),
    }


def _generate_change_record(rng: Random, row: dict) -> dict:
    """Add load metadata to a request. Duplicate rows share a feed year, as in the source."""
    run_date = rng.choice([date(2023, 2, 1), date(2023, 3, 2), date(2023, 4, 1)])
    year = (row["open_datetime"] or rows.NOON).year
    return row | {
        "run_date": run_date,
        "feed_year": year,
        "pq_path": f"f{rng.randrange(60)}",
    }


def _generate_load_log(rng: Random) -> list[dict]:
    return [
        {
            "job_start": Decimal(86_400 * rng.randrange(19_000, 19_003))
            - Decimal("1e-9") * n,
            "job_end": Decimal(rng.randrange(2)),
            "job_runtime": Decimal(rng.choice(["0", "0", "1.000000001"])),
            "feed_year": rng.choice([2010, 2019, 2021, 2022]),
            "max_record_cnt": 3,
            "record_cnt": rng.randrange(5),
            "data_last_edit_date": millis(_WATERMARK)
            + Decimal("0.75")
            - rng.randrange(2),
            "pq_path": f"f{rng.randrange(40, 80)}",
        }
        for n in range(60)
    ]


def _generate_feed_tables(rng: Random) -> dict[str, list[dict]]:
    """Generate feed responses: 2020 and 2021 are complete, 2019 is unchanged, other years fail."""
    edit_times = {
        2019: _WATERMARK,
        **dict.fromkeys([2020, 2021, 2022, 2023], datetime(2023, 8, 1)),
    }
    layers = [
        {"feed_year": year, "meta_json": meta_json(ts, 3)}
        for year, ts in edit_times.items()
    ]
    layers += [
        {"feed_year": 2017, "meta_json": None},
        {"feed_year": 2018, "meta_json": _ERROR_RESPONSE},
    ]

    counts, pages = [], []
    for pull_id, year in enumerate([*range(2017, 2025), *[2020, 2021] * 6]):
        pull = {"pull_id": pull_id, "feed_year": year}
        records = [
            _to_feed_record(_generate_request(rng, [0, 1, None]))
            for _ in range(pull_id % 9)
        ]
        count_overrides = {
            2022: json.dumps({"count": len(records) + 4}),
            2023: _ERROR_RESPONSE,
        }
        count_json = count_overrides.get(year, json.dumps({"count": len(records)}))
        counts.append(
            pull | {"fetched_at": rng.choice(_TIMESTAMPS), "count_json": count_json}
        )
        for offset in range(0, len(records) + 1, 3):
            page = records[offset : offset + 3]
            valid_json = page_json(*page, indent=rng.choice([None, 1]))
            prior_responses = [
                valid_json,
                page_json(*page[1:]),
                valid_json[:-2],
                valid_json + "x",
            ]
            for text in [
                *rng.sample(prior_responses, 2),
                valid_json,
                rng.choice(_INVALID_PAGES),
            ]:
                fetch = {"fetch_id": len(pages), "fetched_at": rng.choice(_TIMESTAMPS)}
                pages.append(
                    pull | fetch | {"result_offset": offset, "page_json": text}
                )

    schema_drift_json = (
        '{"features": [{}, {"attributes": {"caseid": 1, "EXTRA": null, "TITLE": 5}}]}'
    )
    for offset, text in enumerate([schema_drift_json, _ERROR_RESPONSE]):
        orphan_fetch = {"fetch_id": len(pages), "pull_id": 99, "result_offset": offset}
        pages.append(pages[0] | orphan_fetch | {"page_json": text})
    rng.shuffle(pages)
    return {"feed_layers": layers, "feed_counts": counts, "feed_pages": pages}


def _to_feed_record(record: dict) -> dict:
    """Replace non-finite coordinates with "n/a", as the API does; JSON has no NaN or infinity."""
    non_finite_columns = (
        name for name in COORDINATE_COLUMNS if not math.isfinite(record[name] or 0)
    )
    return record | dict.fromkeys(non_finite_columns, "n/a")


def _generate_csv_lines() -> list[dict]:
    lines = [
        "subject,reason,type,title,std_type,std_title,source",
        "a,b,c,d,first,first,",
        'a,b,c,d,"last, really","say ""hi""",""',
        " a ,b,c\\,#d,e,f, ",
        'a,b,"open,d,e,f,g',
        'a,b,st"ray,d,e,f,g',
        "a,b,c,short,e,f",
        "a,b,c,long,e,f,g,",
        'a,"",c,d,e,f,g',
        "",
        None,
    ]
    return [{"line_no": 5 + 2 * n, "line_text": text} for n, text in enumerate(lines)][
        ::-1
    ]


def _generate_neighborhoods() -> list[dict]:
    rings = [
        [(-1, -1.5), (4, -1.5), (4, 4.5), (-1, 4.5), (-1, -1.5)],
        [(2, 1.5), (9, 1.5), (9, 8.5), (6, 8.5), (6, 3), (5, 8.5), (2, 8.5)],
        [(-4, -3.5), (1, 2.5), (1, -3.5), (-4, 2.5), (-4, -3.5)],
        [(-100, 6.5), (100, 6.5), (100, 7.5), (-100, 7.5)],
        [(-9, -9), (9, -9), (0, 9)],
        [(-9, -9), (9, -9), (9, None), (-9, 9), (-9, -9)],
        [(50, 50)] * 4,
        [],
    ]
    return [
        {
            "neighborhood_id": 20 - index,
            "population": [1000, 0, None][index % 3],
            "boundary": [{"x": x, "y": y} for x, y in ring],
        }
        for index, ring in enumerate(rings)
    ]
