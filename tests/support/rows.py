"""Builders for small test inputs. All requests, names and API responses are synthetic."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from casemart.feed.documents import FEATURE_FIELDS
from casemart.schemas import (
    CATEGORY_ENTRY_SCHEMA,
    CATEGORY_NAME_COLUMNS,
    REQUEST_SCHEMA,
    Columns,
    to_ddl,
)
from casemart.sources.inputs import TABLE_SCHEMAS

EPOCH = datetime(1970, 1, 1)
NOON = datetime(2022, 3, 1, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(38,9)": pa.decimal128(38, 9),
    "array<struct<x:double,y:double>>": pa.list_(
        pa.struct({"x": pa.float64(), "y": pa.float64()})
    ),
}


def names(*values: str | None) -> dict:
    return dict(zip(CATEGORY_NAME_COLUMNS, values, strict=True))


def entry(raw_names: dict, standard_name: str, source: str | None = None) -> dict:
    return raw_names | {
        "std_type_name": standard_name,
        "std_title": standard_name,
        "source": source,
    }


POTHOLE = names("Streets", "Repair", "Pothole", "Pothole")
POTHOLE_BY_APP = names("Streets", "Repair", "Pothole - App", "Pothole - App")
SNOW = names("Sidewalks", "Winter", "Snow", "Snow")
UNMAPPED_CATEGORY = names("Parks", "Trees", "Fallen tree", "Fallen tree")
CATEGORY_LIST = [
    entry(POTHOLE, "Pothole"),
    entry(POTHOLE_BY_APP, "Pothole", "App"),
    entry(SNOW, "Snow"),
]


def make_request(case_id: int | None, **overrides) -> dict:
    """Build an open pothole request that passes every check, then apply ``overrides``."""
    defaults = POTHOLE | {
        "case_id": case_id,
        "object_id": case_id,
        "open_datetime": NOON,
        "case_status": 1,
        "closed_datetime": None,
        "last_update_datetime": NOON,
        "coord_x": 1000.0,
        "coord_y": 2000.0,
        "geometry_x": 10.0,
        "geometry_y": 20.0,
    }
    return defaults | overrides


def closed(case_id: int | None, minutes: int, **overrides) -> dict:
    """Build the default request, closed ``minutes`` after it was opened."""
    closed_at = NOON + timedelta(minutes=minutes)
    return (
        make_request(
            case_id,
            case_status=0,
            closed_datetime=closed_at,
            last_update_datetime=closed_at,
        )
        | overrides
    )


def millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def page_json(*records: dict, indent: int | None = None) -> str:
    """Serialize requests as an API response page."""
    features = []
    for record in records:
        feature = {"attributes": {}, "geometry": {}}
        for column, (section, field) in FEATURE_FIELDS.items():
            value = record[column]
            feature[section][field] = (
                millis(value) if isinstance(value, datetime) else value
            )
        features.append(feature)
    return json.dumps({"features": features}, indent=indent)


def meta_json(edited_at: datetime, page_size: int) -> str:
    metadata = {
        "maxRecordCount": page_size,
        "editingInfo": {"dataLastEditDate": millis(edited_at)},
    }
    return json.dumps(metadata, indent=2)


def make_arrow_table(columns: Columns, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, columns: Columns, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from rows, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(columns, rows), to_ddl(columns))


def requests(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, REQUEST_SCHEMA, rows)


def entries(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, CATEGORY_ENTRY_SCHEMA, rows)


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write every input table to ``directory`` as Parquet. Omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def bag(rows: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, rows.select(*columns or rows.columns).collect()))


def collect_as_dict(rows: DataFrame, key: str, value: str) -> dict:
    """Collect the ``key`` and ``value`` columns into a dict, asserting that keys are unique."""
    pairs = rows.select(key, value).collect()
    assert len(pairs) == len(dict(pairs)), f"{key} repeats in {pairs}"
    return dict(pairs)


def to_multiset(*rows: tuple) -> Counter:
    """Build a multiset of expected rows to compare with the result of :func:`bag`."""
    return Counter(rows)
