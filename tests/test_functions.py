"""Test the column expression helpers."""

import hashlib
import uuid
from datetime import UTC, datetime, timedelta, timezone
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from editwake.functions import times
from editwake.functions.names import is_anonymous, title_prefix
from editwake.functions.urls import percent_encode
from tests.support.compare import collect_tuples
from tests.support.rows import NOON, make_df_from_tuples


def apply_column_function(spark, function, inputs, data_type: str = "STRING") -> dict:
    df = make_df_from_tuples(
        spark, [(value,) for value in inputs], f"value {data_type}"
    )
    return dict(
        collect_tuples(df.select("value", function(F.col("value")).alias("result")))
    )


def test_parse_iso_time(spark):
    expected = {
        "2024-09-25T12:00:00Z": NOON,
        "2024-09-25T12:00:00": NOON,
        "2024-09-25 12:00:00": NOON,
        "2024-09-25T12:00Z": NOON,
        "20240925T120000Z": NOON,
        "2024-09-25T14:00:00+02:00": NOON,
        "2024-09-25T08:30:00-0330": NOON,
        "2024-09-25T13:00+01": NOON,
        "2024-09-25T12:00:00.25Z": NOON.replace(microsecond=250_000),
        "2024-09-25T14:00:00,123456789+02:00": NOON.replace(microsecond=123_456),
        # In the session time zone, the first falls in a DST gap and the second in a DST overlap.
        "2024-10-06T02:30:00": datetime(2024, 10, 6, 2, 30),
        "2024-04-06T18:45:00+02:00": datetime(2024, 4, 6, 16, 45),
    } | dict.fromkeys(
        [
            None,
            "",
            "now",
            "2024",
            "1727265600",
            "2024-09-25",
            "12:00:00",
            "2024-02-30T12:00:00Z",
        ]
        + [
            "2024-09-25T25:00:00Z",
            "2024-09-25T12:00:00+25:00",
            "2024-09-25T12:00:00 Europe/Oslo",
        ]
    )
    assert apply_column_function(spark, times.parse_iso_time, expected) == expected


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            lambda col: times.truncate_time(col, times.HOUR),
            lambda ts: ts.replace(minute=0, second=0),
        ),
        (
            lambda col: times.add_micros(col, times.DAY),
            lambda ts: ts + timedelta(days=1),
        ),
        (lambda col: times.to_utc(times.to_instant(col)), lambda ts: ts),
        (times.to_instant, lambda ts: ts.replace(tzinfo=UTC)),
        (times.day_of, datetime.date),
        (times.format_iso_time, lambda ts: f"{ts.isoformat()}Z"),
    ],
)
def test_time_arithmetic_ignores_session_time_zone(spark, function, expected):
    timestamps = [
        datetime(2024, 10, 5, 2, 30, 1),
        datetime(2024, 10, 6, 2, 30, 1),
        datetime(2024, 4, 7, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    results = apply_column_function(spark, function, timestamps, "TIMESTAMP_NTZ")
    assert results == {ts: expected(ts) for ts in timestamps}


def test_utc_literal_converts_aware_datetime(spark):
    timestamp = datetime(2024, 9, 25, 14, tzinfo=timezone(timedelta(hours=2)))
    assert collect_tuples(spark.range(1).select(times.utc_literal(timestamp))) == [
        (NOON,)
    ]


def test_percent_encoding(spark):
    texts = ["", "%7E", "a b+c", "é🦉", "".join(map(chr, range(1, 128)))]
    assert apply_column_function(spark, percent_encode, texts) == {
        text: quote(text, safe="") for text in texts
    }


def test_detects_anonymous_usernames(spark):
    ip_addresses = ["192.0.2.1", "999.0.0.1", "2001:DB8:0:1:a:B:c:d"]
    usernames = [
        "192.0.2",
        "192.0.2.1\n",
        "1920.0.2.1",
        "2001:db8::1",
        "١.٢.٣.٤",
        "Ann",
        "",
    ]
    expected = dict.fromkeys(ip_addresses, True) | dict.fromkeys(usernames, False)
    assert apply_column_function(spark, is_anonymous, expected) == expected


def test_title_prefixes(spark):
    expected = {"Talk:A:B": "Talk", ":A": "", "Talk": None}
    assert apply_column_function(spark, title_prefix, expected) == expected
