"""Synthetic low-cardinality tables in which ties, revision forks and boundary values are common."""

import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path

from tests.support.rows import (
    body,
    entry,
    message,
    record,
    make_response,
    omit_keys,
    write_tables,
)

_USERNAMES = [
    "Ann",
    "ann",
    "Ann ",
    "",
    "Zoé",
    "Zoé",
    "～",
    "🦉",
    "x" * 25,
    "x" * 25 + " ",
    "192.0.2.1",
    "192.0.2.1\n",
    "2001:db8:0:1:A:b:c:d",
    "Bo",
    "Cy",
    "Di",
]
_TITLES = [
    "Heron",
    "heron",
    "Talk:Heron",
    "Talk",
    ":Talk",
    "No space:a:b",
    'Say "a\\b"',
    "",
    "{x}",
]
_TYPES = ["edit"] * 8 + ["new", "new", "log", "categorize", "board-reply"]

# The last timestamp falls in the daylight saving gap of the test session's time zone.
_BASE_TIMESTAMPS = [
    datetime(2024, 9, 2),
    datetime(2024, 9, 10, 23, 59, 30),
    datetime(2024, 9, 23, 23, 59, 30),
    datetime(2024, 9, 26, 23, 59, 30),
    datetime(2024, 9, 29, 23, 30),
    datetime(2024, 10, 6, 2, 9, 30),
]
_OFFSET_SECONDS = [
    0,
    0,
    0.000001,
    10,
    30,
    59.999999,
    60,
    60,
    61,
    1800,
    3600,
    3600.000001,
    5401,
    86400,
]
_DELAYS = [-0.0005, 0, 0.0015, 3, 600, 600.001, 3600, 3600.001, 86400, 86400.000001]

_MALFORMED_VALUES = [
    None,
    b"",
    b"\xff\xfe",
    "null",
    "{}",
    "[{}]",
    '{"title": "cut',
    "plain text",
]
_MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<p>busy</p>",
    "[]",
    '{"error": {"code": "slow"}}',
    '{"error": null}',
    '{"query": 1}',
    '{"query": {"recentchanges": {}}}',
    body(),
    body(None),
    body(3),
    body({})[:-1],
]


def _generate_changes(rng: random.Random, count: int) -> list[dict]:
    def generate_change() -> dict:
        revision_id = rng.randrange(1, 40)
        fields = {
            "title": rng.choice(_TITLES[:1] * 8 + _TITLES),
            "username": rng.choice(_USERNAMES[:1] * 8 + _USERNAMES),
            "change_type": rng.choice(_TYPES),
            "pageId": rng.choice(
                [1, rng.randrange(8), rng.randrange(8), rng.randrange(90)]
            ),
            "oldsize": rng.choice([0, 5, 2**31 - 1]),
            "newsize": rng.choice([0, 5, 5, -(2**31)]),
            "revisionId": revision_id,
            "old_revisionId": revision_id - rng.choice([1, 1, 1, 1, 2, 0, -1]),
            "timestamp": rng.choice(_BASE_TIMESTAMPS)
            + timedelta(seconds=rng.choice(_OFFSET_SECONDS)),
        }
        if rng.random() < 0.1:
            fields[rng.choice([*fields, "timestamp", "timestamp", "timestamp"])] = None
        return dict.fromkeys(fields) if rng.random() < 0.01 else fields

    return [generate_change() for _ in range(count)]


def _generate_stored_rows(rng: random.Random, changes: list[dict]) -> list[dict]:
    variations = [{}] * 12 + [
        {"timestamp": None},
        {"username": "Bo"},
        {"title": "Egret"},
    ]
    rows = [
        fields
        | rng.choice(variations)
        | {"uid": str(uuid.UUID(int=rng.getrandbits(128)))}
        for fields in rng.choices(changes, k=len(changes))
    ]
    return rows + rows[:20]


def _generate_records(rng: random.Random, changes: list[dict]) -> list[dict]:
    variations = [{}] * 30 + [
        {"pageId": "1"},
        {"newsize": 1.5},
        {"oldsize": 2**31},
        {"title": 12},
        {"time": "soon"},
        {"time_stamp": "2024-09-25T01:00:00+02:00"},
        {"tags": [1], "minor": True, "meta": {}},
        {"username": "ANN"},
        {"username": "Ed", "pageId": 500},
    ]
    rows, offset = [], 0
    for fields in rng.choices(changes, k=len(changes)):
        offset += rng.choice([1, 1, 1, 2, 63, 64, 5_000])
        value = message(fields, **rng.choice(variations))
        sent_at = (fields["timestamp"] or _BASE_TIMESTAMPS[-1]) + timedelta(
            seconds=rng.choice(_DELAYS)
        )
        rows.append(
            record(
                rng.choice(_MALFORMED_VALUES) if rng.random() < 0.04 else value,
                offset,
                topic=rng.choice(["recent_changes"] * 5 + ["mirror"]),
                partition=rng.choice([0, 0, 2, 10]),
                timestamp=sent_at,
            )
        )
    dense_rows = [
        record(message(), offset, partition=11) for offset in (64, 65, 70, 127, 128)
    ]
    return rng.sample(rows + dense_rows, k=len(rows) + len(dense_rows))


def _generate_responses(rng: random.Random, changes: list[dict]) -> list[dict]:
    def generate_entry() -> dict | None:
        flags = dict.fromkeys(
            rng.sample(["bot", "anon", "minor", "userhidden", "Bot"], k=2)
        )
        log_fields = {
            "logid": rng.choice([1, 2, 3, 4, "5"]),
            "logtype": rng.choice(["move", "block", None]),
            "logparams": rng.choice([{"target_title": "Egret"}, {}, []]),
        }
        fields = entry(rng.choice(changes), rcid=rng.choice([rng.randrange(300), "9"]))
        omitted_keys = rng.choice([()] * 9 + [("user",), ("oldlen", "title")])
        return (
            omit_keys(fields | flags | log_fields, *omitted_keys)
            if rng.random() < 0.95
            else None
        )

    bodies = [
        body(*(generate_entry() for _ in range(rng.randint(1, 4)))) for _ in range(120)
    ]
    rows = [
        make_response(
            text,
            poll_id,
            status=rng.choice([200, 200, 299, 199, 503, None]),
            received_at=rng.choice(_BASE_TIMESTAMPS),
        )
        for poll_id, text in enumerate(_MALFORMED_BODIES + bodies)
    ]
    return rows + rows[::9]


def _generate_log_entries(rng: random.Random) -> list[dict]:
    actions = [
        ("delete", "delete"),
        ("delete", "restore"),
        ("move", "move"),
        (None, "delete"),
    ]
    rows = [
        dict(zip(("log_type", "log_action"), rng.choice(actions)))
        | {
            "logid": logid,
            "title": rng.choice([*_TITLES, "Egret", None]),
            "target_title": rng.choice([*_TITLES, None]),
            "pageId": rng.choice([0, 0, None, -1, 3, 200 + logid]),
            "timestamp": fields["timestamp"],
        }
        for logid, fields in enumerate(_generate_changes(rng, 300))
    ]
    return rows + rows[::7]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    changes = _generate_changes(rng, 1_500)
    params = [{}, {"b": "a b+c*~é|", "a": None, "B&": "=", "a-": "%7E"}]
    return write_tables(
        data_dir,
        stored_changes=_generate_stored_rows(rng, changes),
        topic_records=_generate_records(rng, changes),
        feed_responses=_generate_responses(rng, changes),
        feed_requests=[
            {
                "poll_id": poll_id,
                "run_id": poll_id // 7,
                "sent_at": rng.choice(_BASE_TIMESTAMPS),
                "url": "https://wiki.example/api",
                "params": rng.choice(params),
            }
            for poll_id in range(3, 150)
        ],
        consumer_commits=[
            {
                "epoch_id": epoch * 7_000,
                "topic": "recent_changes",
                "partition": partition,
                "next_offset": rng.randrange(1_000_000),
                "committed_at": _BASE_TIMESTAMPS[0],
            }
            for epoch in range(12)
            for partition in (0, 2, 5, 11)
        ]
        * 2,
        revision_labels=[
            {
                "revisionId": rng.randrange(50),
                "damaging": rng.choice([True, False, None]),
                "reviewed_at": rng.choice(_BASE_TIMESTAMPS[:3]),
            }
            for _ in range(250)
        ],
        account_labels=[
            {"username": name, "is_bot": rng.choice([True, False, None])}
            for name in _USERNAMES[2:]
        ],
        log_entries=_generate_log_entries(rng),
        wiki_namespaces=[
            {"prefix": "", "ns": 0, "is_talk": False},
            {"prefix": "Talk", "ns": 1, "is_talk": True},
        ],
    )
