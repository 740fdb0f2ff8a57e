"""Helpers for streaming jobs that evaluate each edit against edits close to it in event time.

Those edits can arrive out of order and in any number, so they are stored in a table partitioned by
hour instead of in per-key state, and each batch reads only the partitions it needs. The table may
contain duplicate edits, which its readers tolerate.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from editwake.operators.changes import distinct_edits
from editwake.operators.messages import decode
from editwake.sinks.hour_table import HourTable
from editwake.streaming.runs import StreamRun
from editwake.workspace import SizedFrame, save


def process_edit_batches(
    records: DataFrame,
    history: HourTable,
    run: StreamRun,
    on_batch: Callable[[SizedFrame, set[int], int], None],
) -> None:
    """Append each batch's edits to `history`, then call `on_batch` with the edits, hours and batch ID."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with save(distinct_edits(decode(batch)), "edits") as batch_edits:
            on_batch(batch_edits, history.append(batch_edits.rows), batch_id)

    run.each_batch(records.select("value", "timestamp"), write_batch)


def validate_span(span: int, max_span: int) -> None:
    """Require a positive span of at most `max_span`, to limit how much history each batch reads."""
    if not 0 < span <= max_span:
        raise ValueError(f"the span must be 1 to {max_span} microseconds, got {span}")
