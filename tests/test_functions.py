"""Tests for surrogate keys and timestamp arithmetic against hand-computed values."""

import hashlib
import math
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql.functions import col

from casemart.functions.documents import parse_bigint
from casemart.functions.keys import category_key, date_id, geography_id
from casemart.functions.times import (
    epoch_micros,
    from_epoch_micros,
    from_epoch_millis,
    minutes_open,
)
from casemart.models.dates import build_date_dimension
from casemart.schemas import COORDINATE_COLUMNS, TIMESTAMP_COLUMNS
from tests.support.rows import (
    EPOCH,
    NOON,
    bag,
    collect_as_dict,
    closed,
    frame,
    names,
    make_request,
    requests,
)


def test_category_id_is_the_md5_of_the_raw_names(spark):
    keys_df = requests(spark, make_request(1, **names("Café", None, "", "x"))).select(
        *category_key()
    )
    assert (
        keys_df.first().category_id
        == hashlib.md5("Café-_null_--x".encode()).hexdigest()
    )


def test_category_key_distinguishes_names_with_colliding_ids(spark):
    colliding_names = [
        ("a-b", "c", None, "e"),
        ("a", "b-c", None, "e"),
        ("a", "b-c", "_null_", "e"),
    ]
    keys_df = requests(
        spark, *(make_request(1, **names(*parts)) for parts in colliding_names)
    ).select(*category_key())
    assert len(bag(keys_df, "category_id")) == 1
    assert len(bag(keys_df)) == 3


def test_geography_id_depends_on_null_positions_but_not_sign_of_zero(spark):
    locations = product([None, 0.0, -0.0, math.nan], repeat=4)
    df = requests(
        spark, *(dict(zip(COORDINATE_COLUMNS, location)) for location in locations)
    )
    keys = bag(df.select(geography_id()))
    assert len(keys) == 3**4
    assert all(len(bytes.fromhex(key)) == 16 and key == key.lower() for (key,) in keys)


def test_date_id_preserves_microsecond_precision(spark):
    combinations = product([None, EPOCH, EPOCH + timedelta(microseconds=1)], repeat=3)
    df = requests(
        spark,
        *(dict(zip(TIMESTAMP_COLUMNS, timestamps)) for timestamps in combinations),
    )
    assert len(bag(df.select(date_id()))) == 3**3


def test_durations_truncate_toward_zero_and_round_half_away_from_zero(spark):
    under_one_minute = timedelta(seconds=59, microseconds=999_999)
    rows = [closed(1, 2124), closed(2, -2124), make_request(3)]
    rows += [
        make_request(4, closed_datetime=NOON + sign * under_one_minute)
        for sign in (1, -1)
    ]
    dates_df = build_date_dimension(requests(spark, *rows))
    assert bag(dates_df, "duration_minutes", "duration_hours", "duration_days") == {
        (2124, 35.4, 1.48): 1,
        (-2124, -35.4, -1.48): 1,
        (None, None, None): 1,
        (0, 0.0, 0.0): 2,
    }


def test_timestamps_in_session_dst_gap_are_not_shifted(spark):
    gap_timestamp = datetime(2021, 3, 14, 2, 30)
    row = make_request(
        1,
        open_datetime=gap_timestamp,
        closed_datetime=gap_timestamp + timedelta(hours=1),
    )
    round_trip = from_epoch_micros(epoch_micros(col("open_datetime")))
    assert requests(spark, row).select(minutes_open(), round_trip).first() == (
        60,
        gap_timestamp,
    )


def test_out_of_range_epoch_millis_become_null(spark):
    expected = {
        -1: EPOCH - timedelta(milliseconds=1),
        0: EPOCH,
        2**62: None,
        None: None,
    }
    df = frame(spark, {"millis": "bigint"}, ({"millis": millis} for millis in expected))
    converted_df = df.withColumn("time", from_epoch_millis(col("millis")))
    assert collect_as_dict(converted_df, "millis", "time") == expected


def test_parse_bigint_accepts_integers_in_decimal_and_scientific_notation(spark):
    expected = {"12": 12, "12.0": 12, "1.2e1": 12, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys(["12.5", "n/a", "", "1e40", str(2**63), None])
    df = frame(spark, {"text": "string"}, ({"text": text} for text in expected))
    parsed_df = df.withColumn("number", parse_bigint(col("text")))
    assert collect_as_dict(parsed_df, "text", "number") == expected
