"""Detect bursts of edits fast enough to suggest automation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sequence, when

from editwake.functions.times import HOUR, MINUTE, from_micros, to_micros, floor_divide
from editwake.operators.joins import broadcast_if_small
from editwake.schemas import CHANGE_SCHEMA, LONG, STRING, TIMESTAMP_NTZ, struct
from editwake.sinks.batch_tables import UpsertTable
from editwake.sinks.hour_table import HourTable, expand_hour_partitions
from editwake.sources.tables import stream_table
from editwake.streaming.history import validate_span, process_edit_batches
from editwake.streaming.runs import StreamRun
from editwake.workspace import SizedFrame, new_folder

BURST_ALERT_SCHEMA = struct(
    username=STRING,
    hour=TIMESTAMP_NTZ,
    fast_edits=LONG,
    peak_rate=LONG,
    first_alert=TIMESTAMP_NTZ,
)

_ALERT_KEY = ["username", "hour"]

# Rates are computed as running sums within time buckets of this many lookback spans.
_SPANS_PER_BUCKET = 10


def track_bursts(
    records: DataFrame,
    folder: str,
    run: StreamRun,
    least_rate: int = 10,
    span: int = MINUTE,
) -> UpsertTable:
    """Upsert an alert for each `username` and `hour` in which an edit's rate reaches `least_rate`.

    An edit's rate is its editor's edit count in the sliding window of length `span` ending at it.
    """
    validate_span(span, HOUR)
    spark = records.sparkSession
    table = UpsertTable(spark, f"{folder}/alerts", _ALERT_KEY, BURST_ALERT_SCHEMA)
    history = HourTable(spark, f"{folder}/edits", CHANGE_SCHEMA)

    def explode_to_hours(edits: DataFrame) -> DataFrame:
        return _explode_to_periods(
            edits.withColumn("at", to_micros("timestamp")), "hour", HOUR, span
        )

    def upsert_alerts(batch_edits: SizedFrame, hours: set[int], batch_id: int) -> None:
        affected_keys = batch_edits.bounding(
            explode_to_hours(batch_edits.rows).select(*_ALERT_KEY).distinct(), times=2
        )
        nearby_edits = explode_to_hours(
            history.read(expand_hour_partitions(hours, span, span))
        )
        affected_edits = nearby_edits.join(
            broadcast_if_small(affected_keys), _ALERT_KEY, "left_semi"
        ).distinct()
        alerts = (
            _sliding_edit_rates(affected_edits, span)
            .filter(col("rate") >= least_rate)
            .groupBy("username", from_micros(col("hour") * HOUR).alias("hour"))
            .agg(
                F.sum("edits").alias("fast_edits"),
                F.max("rate").alias("peak_rate"),
                from_micros(F.min("at")).alias("first_alert"),
            )
        )
        table.upsert(alerts, batch_id)

    process_edit_batches(records, history, run, upsert_alerts)
    return table


def _explode_to_periods(
    edits: DataFrame, period_col: str, period_length: int, span: int
) -> DataFrame:
    """Emit each edit for its own period, and again for the next period if its span overlaps it."""
    period_bounds = (
        floor_divide(col("at") + offset, period_length) for offset in (0, span)
    )
    return edits.withColumn(period_col, explode(sequence(*period_bounds)))


def _sliding_edit_rates(edits: DataFrame, span: int) -> DataFrame:
    """Return the `edits` count and sliding-window `rate` per editor and edit time (`at`).

    The rate is a running sum: each edit adds 1 at its event time and subtracts 1 a span later.
    """
    event_time, delta = col("at"), col("step")
    deltas = (
        _explode_to_periods(edits, "stretch", span * _SPANS_PER_BUCKET, span)
        .withColumn("step", explode(lit([1, -1])))
        .groupBy(
            *_ALERT_KEY,
            "stretch",
            when(delta > 0, event_time).otherwise(event_time + span).alias("at"),
        )
        .agg(F.sum(delta).alias("step"), count_if(delta > 0).alias("edits"))
    )
    bucket_window = Window.partitionBy(*_ALERT_KEY, "stretch").orderBy(event_time)
    return deltas.withColumn("rate", F.sum(delta).over(bucket_window)).filter(
        (col("edits") > 0)
        & (col("hour") == floor_divide(event_time, HOUR))
        & (col("stretch") == floor_divide(event_time, span * _SPANS_PER_BUCKET))
    )


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retained topic into a table of edit burst alerts."""
    records = stream_table(spark, data_dir, "topic_records")
    return track_bursts(
        records, new_folder(spark, "bursts"), StreamRun.once(spark)
    ).read()
