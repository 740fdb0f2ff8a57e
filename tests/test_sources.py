"""Tests for the HTTP source and topics. URLs and credentials are fake; no requests are sent."""

import io
import json
import re
from unittest import mock
from urllib import error, request, response

import pytest
from pyspark.sql.functions import spark_partition_id

from editwake.plans.ingest.producer import poll
from editwake.schemas import TOPIC_RECORD_SCHEMA
from editwake.sources.http import fetch, http_transport, build_poll_requests
from tests.support.compare import sorted_column_values, collect_tuples

URL = "https://wiki.example/api"


def test_poll_records_successful_and_failed_requests(spark, tmp_path):
    def transport(req, timeout):
        errors_by_poll_id = {
            0: TimeoutError(),
            1: ConnectionResetError(),
            2: ValueError(),
        }
        if req["poll_id"] in errors_by_poll_id:
            raise errors_by_poll_id[req["poll_id"]]
        return {3: 503, 4: 200}[req["poll_id"]], f"waited {timeout}"

    requests_df = build_poll_requests(
        spark.range(5).toDF("poll_id"), URL, changes_per_poll=50
    )
    responses_df = poll(requests_df, str(tmp_path), transport, timeout=2.5)
    assert collect_tuples(
        responses_df.orderBy("poll_id").select("status", "body", "error")
    ) == [
        (None, None, "timeout"),
        (None, None, "broken"),
        (None, None, "broken"),
        (503, "waited 2.5", "http_error"),
        (200, "waited 2.5", None),
    ]
    assert set(sorted_column_values(responses_df, "request_url")) == {
        f"{URL}?action=query&format=json&list=recentchanges&rclimit=50"
        "&rcprop=title%7Cids%7Csizes%7Cflags%7Cuser%7Ctimestamp%7Cloginfo"
    }


def test_request_concurrency_is_limited_by_task_count(spark):
    requests_df = build_poll_requests(spark.range(1_200).toDF("poll_id"), URL)
    responses_df = fetch(requests_df, lambda *_: (200, ""), at_once=2)
    partition_sizes = sorted_column_values(
        responses_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) == 2 and sum(partition_sizes) == 1_200


def get_with_mock_urlopen(**mock_kwargs):
    with mock.patch.object(request, "urlopen", **mock_kwargs) as urlopen:
        return http_transport("tester")({"request_url": URL}, 3.0), urlopen


def test_http_transport_returns_status_and_text():
    http_response = response.addinfourl(io.BytesIO("é".encode()), {}, URL, 200)
    result, urlopen = get_with_mock_urlopen(return_value=http_response)
    assert result == (200, "é")
    assert urlopen.call_args.kwargs == {"timeout": 3.0}
    assert urlopen.call_args.args[0].get_header("User-agent") == "tester"


def test_http_transport_returns_error_response_body():
    http_error = error.HTTPError(URL, 429, "slow down", {}, io.BytesIO(b"wait"))
    assert get_with_mock_urlopen(side_effect=http_error)[0] == (429, "wait")


def test_http_transport_raises_timeout_error_on_connection_timeout():
    with pytest.raises(TimeoutError):
        get_with_mock_urlopen(side_effect=error.URLError(TimeoutError()))


def test_http_transport_rejects_file_urls():
    with pytest.raises(ValueError, match="not an HTTP address"):
        http_transport()({"request_url": "file:///etc/hostname"}, 1.0)
