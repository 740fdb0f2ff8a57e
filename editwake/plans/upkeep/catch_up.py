"""Backfill changes that were missed by polling."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    current_timestamp,
    min_by,
    regexp_replace,
    xxhash64,
)

from editwake.folders import Folder
from editwake.functions.times import format_iso_time
from editwake.operators.feed import RECENT_CHANGES, FeedLayout, flatten
from editwake.operators.messages import with_event_time
from editwake.plans.audits.polls import find_rcid_gaps, get_rcid_timestamps
from editwake.schemas import (
    CHANGE_FIELDS,
    FEED_RESPONSE_SCHEMA,
    LONG,
    MESSAGE_SCHEMA,
    struct,
    field_types,
)
from editwake.sources.http import Transport, build_poll_requests
from editwake.sources.paging import PAGED_RESPONSE_SCHEMA, fetch_pages
from editwake.sources.tables import read_files
from editwake.workspace import save, unique_name

UNFINISHED_DIR = "_unfinished"

# Maximum number of changes the feed returns per response.
_PAGE_SIZE = 500

_RANGE_KEY = ["first_rcid", "last_rcid"]
_RCID_FEED_LAYOUT = FeedLayout(
    RECENT_CHANGES.list_path,
    {"rcid": "rcid", **RECENT_CHANGES.keys},
    struct(rcid=LONG, **field_types(MESSAGE_SCHEMA)),
)


class FetchResult(NamedTuple):
    """Every request attempt with its `rcid` range, and the unfinished ranges with their `cursor`."""

    answers: DataFrame
    unfinished: DataFrame


def catch_up(
    spark: SparkSession, url: str, landing: str, transport: Transport, **options
) -> FetchResult:
    """Fetch every `rcid` range missing from the `landing` directory; see `fetch_ranges`.

    Anything left unfinished still shows up as a gap, so the next run retries it.
    """
    requests = build_range_requests(
        read_files(spark, landing, FEED_RESPONSE_SCHEMA), url
    )
    return fetch_ranges(requests, landing, transport, **options)


def build_range_requests(responses: DataFrame, url: str) -> DataFrame:
    """Build a request for each `rcid` gap between landed changes with parseable timestamps.

    The feed lists changes newest first, so the initial `cursor` points to the highest `rcid`.
    """
    gaps = find_rcid_gaps(get_rcid_timestamps(responses).dropna())
    start, end = (
        format_iso_time(time_col, False) for time_col in ("missed_until", "missed_from")
    )
    cursor = concat_ws("|", regexp_replace(start, r"\D", ""), "last_rcid")
    polls = gaps.withColumns(
        {"poll_id": xxhash64("first_rcid", current_timestamp()), "cursor": cursor}
    )
    return build_poll_requests(polls, url, _PAGE_SIZE, rcstart=start, rcend=end)


def fetch_ranges(
    requests: DataFrame, landing: str, transport: Transport, **options
) -> FetchResult:
    """Fetch the ranges, forwarding `timeout`, `retries` and `at_once` to `fetch_pages`.

    All responses and failures are written to the landing directory, as for regular polls.
    Unfinished ranges are recorded in its `_unfinished` subdirectory, which readers ignore.
    """
    spark = requests.sparkSession
    run_name = unique_name("catch_up")
    landing_dir = Folder(spark, landing)
    requests = save(requests, "requests").rows
    landing_dir.add_once(run_name, fetch_pages(requests, transport, **options))
    landed = read_files(spark, (landing_dir / run_name).path, PAGED_RESPONSE_SCHEMA)
    responses = landed.join(requests.select("poll_id", *_RANGE_KEY), "poll_id")
    unfinished = responses.filter(~col("finished")).select(*_RANGE_KEY, "cursor")
    (landing_dir / UNFINISHED_DIR).add_once(run_name, unfinished)
    return FetchResult(
        responses,
        read_files(
            spark, (landing_dir / UNFINISHED_DIR / run_name).path, unfinished.schema
        ),
    )


def recovered_changes(responses: DataFrame) -> DataFrame:
    """Return the first occurrence of each `rcid` per range, with the range's `finished` flag.

    A range with no recovered changes yields one row with null change fields.
    """
    pages = responses.filter("is_page").select(*_RANGE_KEY, "step", "body")
    in_range = flatten(pages, _RCID_FEED_LAYOUT).filter(
        col("rcid").between(*map(col, _RANGE_KEY))
    )
    first_change = min_by(F.struct(*CHANGE_FIELDS), F.struct("step", "position")).alias(
        "change"
    )
    changes = with_event_time(in_range).groupBy(*_RANGE_KEY, "rcid").agg(first_change)
    statuses = responses.select(*_RANGE_KEY, "finished").dropna()
    return statuses.join(changes, _RANGE_KEY, "left").select(
        *statuses.columns, "rcid", "change.*"
    )
