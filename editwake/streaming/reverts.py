"""Detect edits that are reverted soon after they were made."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from editwake.functions.times import DAY, HOUR, SECOND, to_micros, floor_divide
from editwake.operators.changes import find_revert_pairs, get_revertible_edits
from editwake.operators.joins import filter_by_batch_keys
from editwake.schemas import CHANGE_SCHEMA, LONG, STRING, TIMESTAMP_NTZ, struct
from editwake.sinks.hour_table import HourTable, expand_hour_partitions
from editwake.sources.tables import stream_table
from editwake.streaming.history import validate_span, process_edit_batches
from editwake.streaming.runs import StreamRun
from editwake.workspace import SizedFrame, new_folder

REVERT_SCHEMA = struct(
    pageId=LONG,
    revisionId=LONG,
    username=STRING,
    undone_at=TIMESTAMP_NTZ,
    undone_revisionId=LONG,
    undone_username=STRING,
    seconds=LONG,
)


def track_reverts(
    records: DataFrame, folder: str, run: StreamRun, within: int = HOUR
) -> HourTable:
    """Append each edit that reverts another at most `within` microseconds later, once both arrive."""
    validate_span(within, DAY)
    spark = records.sparkSession
    table = HourTable(spark, f"{folder}/reverts", REVERT_SCHEMA, time="undone_at")
    history = HourTable(spark, f"{folder}/edits", CHANGE_SCHEMA)
    elapsed = to_micros("timestamp") - to_micros("undone_timestamp")

    def append_reverts(batch_edits: SizedFrame, hours: set[int], batch_id: int) -> None:
        nearby_edits = filter_by_batch_keys(
            history.read(expand_hour_partitions(hours, within, within)),
            batch_edits,
            "pageId",
        )
        existing_reverts = filter_by_batch_keys(
            table.read(expand_hour_partitions(hours, ahead=within)),
            batch_edits,
            "pageId",
        )
        reverts = (
            find_revert_pairs(
                batch_edits.rows, get_revertible_edits(nearby_edits, "timestamp")
            )
            .unionByName(
                find_revert_pairs(
                    nearby_edits, get_revertible_edits(batch_edits.rows, "timestamp")
                )
            )
            .filter(elapsed.between(0, within))
            .withColumns(
                {
                    "undone_at": col("timestamp"),
                    "seconds": floor_divide(elapsed, SECOND),
                }
            )
            .select(*REVERT_SCHEMA.names)
            .distinct()
        )
        table.append(reverts.join(existing_reverts, REVERT_SCHEMA.names, "left_anti"))

    process_edit_batches(records, history, run, append_reverts)
    return table


def stream_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retained topic into a table of edits reverted within an hour."""
    records = stream_table(spark, data_dir, "topic_records")
    return track_reverts(
        records, new_folder(spark, "reverts"), StreamRun.once(spark)
    ).read()
