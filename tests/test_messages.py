"""Test decoding and encoding of topic messages. The malformed payloads are synthetic."""

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from editwake.operators.messages import decode, encode_changes, verdict
from editwake.plans.audits.topic import profile_payload_keys
from editwake.schemas import (
    CHANGE_SCHEMA,
    CHANGE_FIELDS,
    BOOLEAN,
    LONG,
    MESSAGE_SCHEMA,
    STRING,
    struct,
)
from tests.support.compare import collect_tuples
from tests.support.rows import (
    NOON,
    change,
    make_df,
    message,
    make_records_df,
    omit_keys,
)

VALID_JSON = json.dumps(message())
NULL_CHANGE = dict.fromkeys(CHANGE_FIELDS)


def append_json_members(members: str) -> str:
    return f"{VALID_JSON[:-1]}, {members}}}"


# name: (payload, expected decoded fields, expected validation status)
CASES = {
    "plain": (VALID_JSON, change(), "accepted"),
    "padded": (f" \n{VALID_JSON}\r\n", change(), "accepted"),
    "extra keys": (
        message(meta={"title": "x"}, note="y" * 60_000),
        change(),
        "accepted",
    ),
    "keys named like helpers": (
        message(mistyped=True, fault="x"),
        change(),
        "accepted",
    ),
    "no value": (None, NULL_CHANGE, "empty"),
    "no bytes": (b"", NULL_CHANGE, "empty"),
    "only space": (" ", NULL_CHANGE, "corrupt"),
    "JSON null": ("null", NULL_CHANGE, "corrupt"),
    "array": (f"[{VALID_JSON}]", NULL_CHANGE, "corrupt"),
    "cut in a string": (VALID_JSON[:30], NULL_CHANGE, "corrupt"),
    "cut before the brace": (VALID_JSON[:-1], NULL_CHANGE, "corrupt"),
    "cut after a nested object": (
        append_json_members('"meta": {}')[:-1],
        NULL_CHANGE,
        "corrupt",
    ),
    "trailing text": (f"{VALID_JSON} x", NULL_CHANGE, "corrupt"),
    "trailing brace": (f"{VALID_JSON}}}", NULL_CHANGE, "corrupt"),
    "trailing brackets": (f"{VALID_JSON}]}}", NULL_CHANGE, "corrupt"),
    "closing a list": (VALID_JSON + '],"x":[{}', NULL_CHANGE, "corrupt"),
    "closing an object": (VALID_JSON + '],"closed":true}', NULL_CHANGE, "corrupt"),
    "leading zero": (append_json_members('"pageId": 07'), NULL_CHANGE, "corrupt"),
    "number for a key": (append_json_members("7: 7"), NULL_CHANGE, "corrupt"),
    "two objects": (f"{VALID_JSON},{VALID_JSON}", NULL_CHANGE, "corrupt"),
    "single quotes": (VALID_JSON.replace('"', "'"), NULL_CHANGE, "corrupt"),
    "not a number": (append_json_members('"x": NaN'), NULL_CHANGE, "corrupt"),
    "bad UTF-8 in a string": (
        VALID_JSON.encode().replace(b"Heron", b"H\xffron"),
        NULL_CHANGE,
        "corrupt",
    ),
    "quoted integer": (message(pageId="7"), change(pageId=None), "corrupt"),
    "empty text for an integer": (message(pageId=""), change(pageId=None), "corrupt"),
    "fraction": (message(newsize=120.0), change(newsize=None), "corrupt"),
    "object for an integer": (
        message(oldsize={"a": [1]}),
        change(oldsize=None),
        "corrupt",
    ),
    "inner key twice": (
        append_json_members('"pageId": {"a":1,"a":2}'),
        change(pageId=None),
        "corrupt",
    ),
    "size beyond 32 bits": (message(oldsize=2**31), change(oldsize=None), "corrupt"),
    "id beyond 64 bits": (
        message(revisionId=2**63),
        change(revisionId=None),
        "corrupt",
    ),
    "repeated key": (append_json_members('"pageId": 8'), change(pageId=8), "accepted"),
    "repeated key gone wrong": (
        append_json_members('"pageId": "8"'),
        change(pageId=None),
        "corrupt",
    ),
    "repeated key put right": (
        '{"pageId": "8", ' + VALID_JSON[1:],
        change(),
        "accepted",
    ),
    "no keys": ("{}", NULL_CHANGE, "missing_field"),
    "null field": (message(pageId=None), change(pageId=None), "missing_field"),
    "key in other case": (
        VALID_JSON.replace("pageId", "pageid"),
        change(pageId=None),
        "missing_field",
    ),
    "no time": (omit_keys(message(), "time"), change(timestamp=None), "missing_field"),
    "number as text": (message(title=1984), change(title="1984"), "accepted"),
    "padded fraction as text": (
        append_json_members('"title": 1.50'),
        change(title="1.50"),
        "accepted",
    ),
    "exponent as text": (
        append_json_members('"title": 1e3'),
        change(title="1e3"),
        "accepted",
    ),
    "huge exponent as text": (
        append_json_members('"title": -1e999'),
        change(title="-1e999"),
        "accepted",
    ),
    "minus zero as text": (
        append_json_members('"title": -0'),
        change(title="-0"),
        "accepted",
    ),
    "long fraction as text": (
        message(title=12345678.5),
        change(title="12345678.5"),
        "accepted",
    ),
    "fraction in a list": (
        append_json_members('"title": [1.50]'),
        change(title="[1.50]"),
        "accepted",
    ),
    "text like a list": (
        message(title='["a\\", 1]'),
        change(title='["a\\", 1]'),
        "accepted",
    ),
    "list as text": (message(title=[True]), change(title="[true]"), "accepted"),
    "empty time": (message(time=""), change(timestamp=None), "bad_timestamp"),
    "first time key wins": (
        message(time_stamp="soon"),
        change(timestamp=None),
        "bad_timestamp",
    ),
    "first time key null": (message(time_stamp=None), change(), "accepted"),
    "25 code points": (
        message(username="🦉" * 25),
        change(username="🦉" * 25),
        "accepted",
    ),
    "trailing space": (
        message(change_type="x" * 10 + " "),
        change(change_type="x" * 10 + " "),
        "too_long",
    ),
}


@pytest.fixture(scope="module")
def decoded(spark):
    records_df = make_records_df(spark, [payload for payload, _, _ in CASES.values()])
    rows = (
        decode(records_df).withColumn("verdict", verdict()).orderBy("offset").collect()
    )
    return dict(zip(CASES, rows, strict=True))


@pytest.mark.parametrize("case", CASES)
def test_decoding(decoded, case):
    _, expected_fields, expected_status = CASES[case]
    assert {name: decoded[case][name] for name in CHANGE_FIELDS} == expected_fields
    assert decoded[case]["verdict"] == expected_status
    assert decoded[case]["record_time"] == NOON


def test_truncated_messages_decode_to_nulls(spark):
    payload = append_json_members('"tags": [{"a": "}"}], "meta": {"b": {}}')
    decoded_df = decode(
        make_records_df(spark, [payload[:end] for end in range(len(payload))])
    )
    assert set(collect_tuples(decoded_df.select(*CHANGE_FIELDS))) == {(None,) * 9}


def test_decoding_with_custom_schema(spark):
    schema = struct(comment=STRING, minor=BOOLEAN, rcid=LONG)
    payloads = [message(comment="typo", minor=True, rcid=rcid) for rcid in (5, 5.5)]
    decoded_df = decode(make_records_df(spark, payloads), schema).orderBy("offset")
    assert collect_tuples(decoded_df.select(*schema.names, "timestamp")) == [
        ("typo", True, 5, NOON),
        ("typo", True, None, NOON),
    ]


def integers(bits: int):
    return st.none() | st.integers(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)


change_strategy = st.fixed_dictionaries(
    dict.fromkeys(["title", "username", "change_type"], st.none() | st.text())
    | dict.fromkeys(["pageId", "revisionId", "old_revisionId"], integers(64))
    | dict.fromkeys(["oldsize", "newsize"], integers(32))
    | {"timestamp": st.none() | st.datetimes()}
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(change_strategy, min_size=15, max_size=30))
def test_encode_decode_round_trip(spark, changes):
    payloads = [
        payload
        for (payload,) in collect_tuples(
            encode_changes(make_df(spark, changes, CHANGE_SCHEMA))
        )
    ]
    assert all(
        list(json.loads(payload)) == MESSAGE_SCHEMA.names for payload in payloads
    )
    decoded_df = (
        decode(make_records_df(spark, payloads))
        .orderBy("offset")
        .select(*CHANGE_FIELDS)
    )
    assert decoded_df.toArrow().to_pylist() == changes


def test_encoding_can_drop_fractional_seconds(spark):
    changes_df = make_df(
        spark,
        [change(timestamp=datetime(2024, 10, 6, 2, 5, 0, 999_999))],
        CHANGE_SCHEMA,
    )
    ((payload,),) = collect_tuples(encode_changes(changes_df, keep_fraction=False))
    assert json.loads(payload)["time"] == "2024-10-06T02:05:00Z"


def test_payload_key_profile_distinguishes_json_types(spark):
    payload = (
        '{"a": "12", "b": 12, "c": 12.0, "d": 1e3, "e": '
        + "9" * 50
        + ', "f": "true", "g": true,'
        ' "h": "", "i": null, "j": "[]", "k": [], "l": {"m": 1, "m": 2}, "n": 1, "n": "x",'
        ' "q\\" r": -0, "title": 1, "pageId": 1}'
    )
    profile_df = profile_payload_keys(
        make_records_df(spark, [payload, payload[:-1], f"[{payload}]"])
    )
    assert dict(collect_tuples(profile_df.select("json_key", "json_type"))) == (
        dict.fromkeys("afhjn", "string")
        | dict.fromkeys(["b", "e", 'q" r', "title", "pageId"], "integer")
        | {
            "c": "decimal",
            "d": "decimal",
            "g": "boolean",
            "i": "null",
            "k": "array",
            "l": "object",
        }
    )
    assert collect_tuples(profile_df.agg(F.sum("records"), count_if("declared"))) == [
        (16, 1)
    ]
