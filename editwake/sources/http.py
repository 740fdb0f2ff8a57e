"""Sending feed requests from the executors."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import islice
from typing import Any
from urllib import error, request

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from editwake.functions.urls import request_url
from editwake.schemas import FEED_RESPONSE_SCHEMA, STRING, struct, field_types

# Takes a request's columns and a timeout in seconds, and returns the status and the body.
# It raises TimeoutError if no answer comes in time.
Transport = Callable[[Mapping[str, Any], float], tuple[int | None, str | None]]

# Sends a request, and returns its columns with those of the answer. It never raises.
Send = Callable[[dict[str, Any]], dict[str, Any]]

HTTP_RESPONSE_SCHEMA = struct(
    **field_types(FEED_RESPONSE_SCHEMA), request_url=STRING, error=STRING
)

# The query parameters that ask a wiki for its newest change.
FEED_PARAMS = {
    "action": "query",
    "list": "recentchanges",
    "format": "json",
    "rcprop": "title|ids|sizes|flags|user|timestamp|loginfo",
    "rclimit": "1",
}

# Bodies can be large, so a task hands them on this many at a time.
_RESPONSES_PER_BATCH = 500


def build_poll_requests(
    polls: DataFrame, url: str, changes_per_poll: int = 1, **more_params: Column
) -> DataFrame:
    """Make each `poll_id` a request for the newest changes of the wiki at `url`."""
    params = FEED_PARAMS | {"rclimit": str(changes_per_poll)} | more_params
    pairs = (lit(part) for pair in params.items() for part in pair)
    return polls.withColumns({"url": lit(url), "params": create_map(*pairs)})


def http_transport(user_agent: str = "editwake") -> Transport:
    """A transport that sends each request as an HTTP GET."""

    def get(sent: Mapping[str, Any], timeout: float) -> tuple[int, str]:
        if not sent["request_url"].lower().startswith(("http://", "https://")):
            raise ValueError(f"not an HTTP address: {sent['request_url']}")
        call = request.Request(sent["request_url"], headers={"User-Agent": user_agent})
        try:
            reply = request.urlopen(call, timeout=timeout)
        except error.HTTPError as refusal:
            reply = refusal
        except error.URLError as failure:
            if isinstance(failure.reason, TimeoutError):
                raise failure.reason from failure
            raise
        with reply:
            return reply.status, reply.read().decode("utf-8", errors="replace")

    return get


def fetch(
    requests: DataFrame,
    transport: Transport,
    timeout: float = 10.0,
    at_once: int | None = None,
) -> DataFrame:
    """Send every request and return one row for each, whether it was answered or not.

    `error` is `timeout`, `broken` or `http_error`, and null for a status from 200 to 299.
    `at_once` tasks share the requests and each sends one at a time; by default there is one
    task per core. Every action on the result sends the requests again, so land it first.
    """
    return execute_requests(
        requests,
        lambda sent, send: [send(sent)],
        HTTP_RESPONSE_SCHEMA,
        transport,
        timeout,
        at_once,
    )


def execute_requests(
    requests: DataFrame,
    exchange: Callable[[dict[str, Any], Send], Iterable[dict[str, Any]]],
    schema: StructType,
    transport: Transport,
    timeout: float,
    at_once: int | None,
) -> DataFrame:
    """The rows that `exchange` gets for each request, by sending it once or more often."""
    layout = to_arrow_schema(schema)

    def answer(sent: dict[str, Any]) -> dict[str, Any]:
        status, body, failure = None, None, "broken"
        try:
            status, body = transport(sent, timeout)
        except Exception as cause:
            failure = "timeout" if isinstance(cause, TimeoutError) else "broken"
        if status is not None:
            failure = None if 200 <= status <= 299 else "http_error"
        outcome = {"status": status, "body": body, "error": failure}
        return sent | outcome | {"received_at": datetime.now(UTC)}

    def send_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = (sent for batch in batches for sent in batch.to_pylist())
        answers = (row for sent in waiting for row in exchange(sent, answer))
        while some := list(islice(answers, _RESPONSES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(some, layout)

    tasks = at_once or requests.sparkSession.sparkContext.defaultParallelism
    return (
        requests.repartition(tasks, "poll_id")
        .withColumn("request_url", request_url(col("url"), col("params")))
        .drop("url", "params")
        .mapInArrow(send_all, schema)
    )
