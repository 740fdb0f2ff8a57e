"""Tests for the output and idempotency of the table maintenance jobs."""

import json
from collections import Counter
from datetime import date
from urllib.parse import parse_qsl, urlsplit

import pytest

from editwake.plans.ingest.extracts import listed_changes
from editwake.plans.upkeep import catch_up, compaction, erasure, refill, salvage
from editwake.schemas import CHANGE_FIELDS, FEED_RESPONSE_SCHEMA
from editwake.sinks.day_table import DayTable
from editwake.sources.tables import read_files
from tests.support.compare import sorted_column_values, collect_tuples
from tests.support.rows import (
    NOON,
    after,
    body,
    change,
    entry,
    append_parquet_file,
    message,
    make_records_df,
    make_response,
    make_responses_df,
    make_stored_df,
    omit_keys,
)

WIKI_URL = "https://wiki.example/api"


def test_merge_is_idempotent(spark, tmp_path):
    stored_df = make_stored_df(spark, [change(), change(pageId=8, title=None)])
    target = refill.partition_by_day(stored_df, str(tmp_path))
    original_files = set(target.read().inputFiles())
    records_df = make_records_df(
        spark, [message(), message(pageId=8), message(pageId=8), "{}"]
    )
    refill.merge(records_df, target)
    first_merge_rows = Counter(collect_tuples(target.read()))
    refill.merge(records_df, target)
    assert Counter(collect_tuples(target.read())) == first_merge_rows
    assert sorted_column_values(target.read(), "origin") == [
        "stored",
        "stored",
        "topic",
    ]
    assert original_files < set(target.read().inputFiles())


def test_reload_clears_partitions_without_records_and_skips_those_out_of_range(
    spark, tmp_path
):
    timestamps = [after(days=-1), after(), after(days=1), None]
    stored_df = make_stored_df(spark, [change(timestamp=t) for t in timestamps])
    target = refill.partition_by_day(stored_df, str(tmp_path))
    other_partitions = target.days() - {"2024-09-25", "2024-09-26"}
    original_files = set(target.read(other_partitions).inputFiles())
    records_df = make_records_df(
        spark, [message(change(timestamp=t)) for t in timestamps[:2] * 2]
    )
    for _ in range(2):
        refill.reload(records_df, target, date(2024, 9, 25), date(2024, 9, 26))
        assert Counter(
            collect_tuples(target.read().select("timestamp", "origin"))
        ) == Counter([(timestamps[0], "stored"), (NOON, "topic"), (None, "stored")])
    assert set(target.read(other_partitions).inputFiles()) == original_files


def test_backfill_fills_only_unambiguous_timestamps_and_preserves_all_rows(
    spark, tmp_path
):
    null_timestamp_changes = [
        change(pageId=page, timestamp=None, uid=f"page {page}") for page in (1, 1, 2, 3)
    ]
    stored_df = make_stored_df(
        spark, [*null_timestamp_changes, change(pageId=1, timestamp=after(days=9))]
    )
    topic_changes = [change(pageId=1), change(pageId=1), change(pageId=2)]
    records_df = make_records_df(
        spark,
        map(message, [*topic_changes, change(pageId=2, timestamp=after(seconds=1))]),
    )
    report_df = refill.backfill_event_times(
        stored_df, records_df, str(tmp_path / "copy")
    )
    assert sorted(collect_tuples(report_df)) == [
        ("page 1", NOON, 1),
        ("page 2", None, 2),
        ("page 3", None, 0),
    ]
    backfilled_df = spark.read.parquet(str(tmp_path / "copy"))
    assert sorted_column_values(backfilled_df, "timestamp") == [
        None,
        None,
        NOON,
        NOON,
        after(days=9),
    ]
    assert Counter(collect_tuples(backfilled_df.drop("timestamp"))) == Counter(
        collect_tuples(stored_df.drop("timestamp"))
    )


def test_repeated_compaction_removes_no_rows(spark, tmp_path):
    changes = [change(), change(), change(title=None), dict.fromkeys(CHANGE_FIELDS)]
    compacted_df = compaction.compact(
        make_stored_df(spark, changes), str(tmp_path / "once")
    ).read()
    recompacted_df = compaction.compact(compacted_df, str(tmp_path / "twice")).read()
    assert sorted(collect_tuples(compacted_df.select("uid", "copies"))) == [
        ("uid-0", 2),
        ("uid-2", 1),
    ]
    assert sorted_column_values(recompacted_df, "uid") == ["uid-0", "uid-2"]
    with pytest.raises(FileExistsError):
        compaction.compact(compacted_df, str(tmp_path / "once"))


def test_compaction_raises_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    original_append = DayTable.append
    monkeypatch.setattr(
        DayTable, "append", lambda table, df: original_append(table, df.limit(1))
    )
    with pytest.raises(RuntimeError, match="do not add up"):
        compaction.compact(
            make_stored_df(spark, [change(), change(pageId=8)]), str(tmp_path)
        )


def test_recovers_only_unambiguous_numeric_fields(spark):
    recoverable = [
        message(pageId="7", newsize=120.0),
        omit_keys(message(pageid=7), "pageId"),
    ]
    unrecoverable = [
        message(newsize=1.5),
        message(oldsize=str(2**31)),
        message(pageId="7", title=None),
    ]
    recovered_df = salvage.recover_numeric_fields(
        make_records_df(spark, [*recoverable, *unrecoverable, message(), "{", None])
    )
    assert set(collect_tuples(recovered_df.select(*CHANGE_FIELDS))) == {
        tuple(change().values())
    }
    assert dict(collect_tuples(recovered_df.select("offset", "repaired"))) == {
        0: "pageId,newsize",
        1: "pageId",
    }


def test_catch_up_paginates_each_gap_and_resumes_after_failure(spark, tmp_path):
    feed = [
        entry(change(pageId=n, timestamp=after(seconds=n)), rcid=n) for n in range(12)
    ]
    existing_entries = [
        feed[0],
        feed[2],
        feed[3] | {"timestamp": "unreadable"},
        feed[11],
    ]
    append_parquet_file(
        tmp_path,
        [make_response(body(e), e["rcid"]) for e in existing_entries],
        FEED_RESPONSE_SCHEMA,
    )

    def run_catch_up(failing_rcid: int | None) -> tuple[int, list]:
        def paginated_transport(req, timeout):
            params = dict(parse_qsl(urlsplit(req["request_url"]).query))
            start_rcid = int(params["rccontinue"].partition("|")[2])
            if start_rcid == failing_rcid:
                raise TimeoutError
            remaining_entries = feed[start_rcid::-1]
            matching_entries = [
                e
                for e in remaining_entries
                if params["rcend"] <= e["timestamp"] <= params["rcstart"]
            ]
            continuation = (
                {"continue": {"rccontinue": f"then|{start_rcid - 3}"}}
                if matching_entries[3:]
                else {}
            )
            return 200, json.dumps(
                {"query": {"recentchanges": matching_entries[:3]}} | continuation
            )

        result = catch_up.catch_up(
            spark, WIKI_URL, str(tmp_path), paginated_transport, retries=2
        )
        return result.answers.count(), collect_tuples(result.unfinished)

    assert [run_catch_up(rcid) for rcid in (4, None, None)] == [
        (6, [(3, 10, "then|4")]),
        (1, []),
        (0, []),
    ]
    ingested_df = listed_changes(read_files(spark, str(tmp_path), FEED_RESPONSE_SCHEMA))
    assert set(sorted_column_values(ingested_df.dropna(), "pageId")) == set(range(12))


def test_catch_up_terminates_on_cursor_cycle(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        [make_response(body(entry(rcid=9), entry(rcid=1)))],
        FEED_RESPONSE_SCHEMA,
    )

    def cyclic_cursor_transport(req, timeout):
        continuation = {"rccontinue": "b" if req["cursor"] == "a" else "a"}
        return 200, json.dumps(
            {"continue": continuation, "query": {"recentchanges": []}}
        )

    responses_df, unfinished_df = catch_up.catch_up(
        spark, WIKI_URL, str(tmp_path), cyclic_cursor_transport
    )
    assert sorted_column_values(responses_df, "cursor") == [
        "20240925120000|8",
        "a",
        "b",
    ]
    assert collect_tuples(unfinished_df) == [(2, 8, "b")]
    assert collect_tuples(catch_up.recovered_changes(responses_df)) == [
        (2, 8, False, *[None] * 10)
    ]


def test_erasure_rewrites_only_affected_partitions_and_purges_usernames(
    spark, tmp_path
):
    timestamps = [NOON, None, after(days=1)]
    rows = [
        change(revisionId=1 + i // 2, timestamp=t) for i, t in enumerate(timestamps)
    ]
    target = refill.partition_by_day(
        make_stored_df(spark, rows), str(tmp_path / "table")
    )
    target.replace(target.read(), ["2024-09-25"])
    original_files = target.read(["2024-09-26"]).inputFiles()
    hidden_revisions_df = erasure.hidden_revisions(
        make_responses_df(spark, [body(entry(revid=1, userhidden=None))])
    )
    rewritten_partitions = [
        erasure.erase_usernames(target, hidden_revisions_df, str(tmp_path / "retired"))
        for _ in range(2)
    ]
    assert list(map(len, rewritten_partitions)) == [2, 0]
    assert target.read(["2024-09-26"]).inputFiles() == original_files
    all_files_df = spark.read.parquet(
        *map(str, (tmp_path / "table").rglob("*.parquet"))
    )
    assert sorted(
        collect_tuples(all_files_df.select("revisionId", "username")), key=str
    ) == [
        (1, None),
        (1, None),
        (2, "Ann"),
    ]
