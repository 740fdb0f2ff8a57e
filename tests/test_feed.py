"""Test feed response parsing. The malformed response bodies are synthetic."""

import json

import pytest

from editwake.operators.feed import FeedLayout, flatten, find_invalid_responses
from editwake.plans.ingest.extracts import listed_changes, log_events
from editwake.schemas import FEED_KEYS, LONG, STRING, struct
from tests.support.compare import sorted_column_values, collect_tuples
from tests.support.rows import NOON, body, entry, make_responses_df, omit_keys

# name: (body, reason, detail); the rejection reason is None for a usable body.
CASES = {
    "plain": (body(entry()), None, None),
    "several lines": (json.dumps(json.loads(body(entry())), indent=1), None, None),
    "null value": (body(entry(user=None)), None, None),
    "quoted number": (body(entry(newlen="5")), None, None),
    "odd later entries": (body(entry(), None, 3, "x", []), None, None),
    "error beside a list": ('{"error": {}, ' + body(entry())[1:], None, None),
    "no body": (None, "empty", None),
    "no text": ("", "empty", None),
    "only space": (" ", "not_json", None),
    "markup": ("<p>busy</p>", "not_json", None),
    "cut off": (body(entry())[:-1], "not_json", None),
    "trailing text": (body(entry()) + "{}", "not_json", None),
    "closing a list": (body(entry()) + '],"x":[{}', "not_json", None),
    "closing an object": (body(entry()) + '],"closed":true}', "not_json", None),
    "array": (f"[{body(entry())}]", "not_json", None),
    "error": ('{"error": {"code": "slow", "info": "wait"}}', "api_error", "slow"),
    "error as text": ('{"error": "slow"}', "api_error", None),
    "null error": ('{"error": null, "query": []}', "api_error", None),
    "no query": ("{}", "no_list", None),
    "query as number": ('{"query": 1}', "no_list", None),
    "object for the list": (
        json.dumps({"query": {"recentchanges": entry()}}),
        "no_list",
        None,
    ),
    "text for the list": (
        json.dumps({"query": {"recentchanges": "[]"}}),
        "no_list",
        None,
    ),
    "empty list": (body(), "no_changes", None),
    "null entry": (body(None, entry()), "bad_entry", None),
    "empty text as entry": (body(""), "bad_entry", None),
    "list as entry": (body([entry()]), "bad_entry", None),
    "entry spelled as text": (body(json.dumps(entry())), "bad_entry", None),
    "absent keys": (
        body(omit_keys(entry(), "oldlen", "user"), entry()),
        "missing_keys",
        "user,oldlen",
    ),
    "no keys": (body({}), "missing_keys", ",".join(FEED_KEYS)),
    "absent beside null": (
        body(omit_keys(entry(user=None), "type")),
        "missing_keys",
        "type",
    ),
    "key in other case": (
        body(omit_keys(entry(User="Ann"), "user")),
        "missing_keys",
        "user",
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark):
    responses_df = make_responses_df(spark, [text for text, _, _ in CASES.values()])
    rejected = {
        row["poll_id"]: row for row in find_invalid_responses(responses_df).collect()
    }
    usable = dict(
        collect_tuples(flatten(responses_df, limit=1).select("poll_id", "usable"))
    )
    return {
        case: (usable[poll_id], rejected.get(poll_id))
        for poll_id, case in enumerate(CASES)
    }


@pytest.mark.parametrize("case", CASES)
def test_response_is_usable_or_rejected_with_reason(outcomes, case):
    is_usable, rejected = outcomes[case]
    if CASES[case][1] is None:
        assert is_usable and rejected is None
    else:
        assert not is_usable
        assert (rejected["body"], rejected["reason"], rejected["detail"]) == CASES[case]


@pytest.mark.parametrize(
    "limit, positions", [(None, [0, 2, 3]), (3, [0, 2]), (1, [0]), (0, [])]
)
def test_skipped_entries_count_toward_limit(spark, limit, positions):
    responses_df = make_responses_df(spark, [body(entry(), None, entry(), entry())])
    assert (
        sorted_column_values(listed_changes(responses_df, limit=limit), "position")
        == positions
    )


def test_entry_values_are_unchanged(spark):
    title = '{"a": ["{", \\ 🦉'
    text = body(entry(title=title, user=12, newlen=1.5)).replace(
        '"type"', '"type": "x", "type"'
    )
    changes_df = listed_changes(make_responses_df(spark, [text]))
    assert collect_tuples(
        changes_df.select("title", "username", "change_type", "oldsize", "newsize")
    ) == [(title, "12", "edit", 100, None)]


def test_parses_custom_feed_layout(spark):
    layout = FeedLayout(
        ["items"], {"id": "itemId", "at": "time"}, struct(itemId=LONG, time=STRING)
    )
    text = json.dumps({"items": [{"id": 1}, {"id": 2, "at": "2024-09-25T12:00:00Z"}]})
    changes_df = listed_changes(make_responses_df(spark, [text]), layout)
    assert changes_df.columns == ["poll_id", "position", "itemId", "timestamp"]
    assert collect_tuples(changes_df) == [(0, 1, 2, NOON)]


def test_extracts_log_event_with_unicode_escaped_key(spark):
    text = body(entry(type="log", logid=5)).replace("logid", r"l\u006fgid")
    assert sorted_column_values(
        log_events(make_responses_df(spark, [text])), "logid"
    ) == [5]


def test_preserves_number_format_in_string_fields_and_nulls_only_invalid_field(spark):
    json_literals = ["1.50", "1e3", "12345678.5", "[-0,1.0]"]
    bodies = [body(entry()).replace('"Heron"', literal) for literal in json_literals]
    bodies.append(body(entry()).replace('"pageid": 7', '"pageid": {"a": 1, "a": 2}'))
    changes_df = listed_changes(make_responses_df(spark, bodies)).orderBy("poll_id")
    assert collect_tuples(changes_df.select("title", "pageId")) == [
        *zip(json_literals, [7] * 4),
        ("Heron", None),
    ]
