"""Concurrent cursor-based pagination of feed requests."""

import json
from collections.abc import Iterator
from itertools import count
from typing import Any
from urllib.parse import quote_plus

from pyspark.sql import DataFrame

from editwake.schemas import BOOLEAN, LONG, STRING, struct, field_types
from editwake.sources.http import (
    HTTP_RESPONSE_SCHEMA,
    Send,
    Transport,
    execute_requests,
)

CURSOR_PARAM = "rccontinue"

# `poll_id` identifies the request and `step` numbers its HTTP calls. Only the last sets `finished`.
PAGED_RESPONSE_SCHEMA = struct(
    **field_types(HTTP_RESPONSE_SCHEMA),
    step=LONG,
    cursor=STRING,
    is_page=BOOLEAN,
    finished=BOOLEAN,
)


def fetch_pages(
    requests: DataFrame,
    transport: Transport,
    timeout: float = 10.0,
    retries: int = 1,
    at_once: int | None = None,
) -> DataFrame:
    """Paginate each request starting from its `cursor`, and return one row per HTTP call.

    A call that returns no valid page is retried up to `retries` times, incrementing `attempt`.
    A request is finished when a page has no next cursor. It stops unfinished if the retries for
    a page are exhausted, or if a page returns a cursor that was already requested.
    """

    def reject_json_constant(constant: str) -> None:
        raise ValueError(constant)

    def parse_page(response: dict[str, Any]) -> dict | None:
        try:
            page = json.loads(response["body"], parse_constant=reject_json_constant)
            changes = page["query"]["recentchanges"]
        except (KeyError, RecursionError, TypeError, ValueError):
            return None
        return page if isinstance(changes, list) and not response["error"] else None

    def get_next_cursor(page: dict) -> str | None:
        continuation = page.get("continue")
        cursor = (
            continuation.get(CURSOR_PARAM) if isinstance(continuation, dict) else None
        )
        return cursor if isinstance(cursor, str | None) else json.dumps(cursor)

    def paginate(request: dict[str, Any], send: Send) -> Iterator[dict[str, Any]]:
        cursor = request["cursor"]
        attempt = 0
        seen_cursors = set()
        for step in count():
            seen_cursors.add(cursor)
            url = f"{request['request_url']}&{CURSOR_PARAM}={quote_plus(cursor)}"
            response = send(
                request | {"request_url": url, "cursor": cursor, "attempt": attempt}
            )
            page = parse_page(response)
            cursor, attempt = (
                (get_next_cursor(page), 0) if page else (cursor, attempt + 1)
            )
            should_continue = (
                cursor is not None and cursor not in seen_cursors
                if page
                else attempt <= retries
            )
            finished = None if should_continue else cursor is None
            yield response | {"step": step, "is_page": bool(page), "finished": finished}
            if not should_continue:
                return

    return execute_requests(
        requests, paginate, PAGED_RESPONSE_SCHEMA, transport, timeout, at_once
    )
