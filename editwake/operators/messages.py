"""Convert between topic messages and typed change rows, without shuffles or Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, uuid, when
from pyspark.sql.types import StructType

from editwake.functions.json import (
    has_schema_mismatch,
    read_fields,
    decode_utf8,
    serialize_object,
)
from editwake.functions.reuse import built_once
from editwake.functions.times import format_iso_time, parse_iso_time, add_micros, to_utc
from editwake.operators.changes import is_complete, is_too_long
from editwake.operators.frames import expand_struct
from editwake.schemas import (
    BINARY,
    MESSAGE_SCHEMA,
    PARSED_CHANGE_SCHEMA,
    CHANGE_WITH_OFFSET_SCHEMA,
    STRING,
    struct,
    field_types,
)

# The keys that may hold a message's event time, in order of precedence.
TIME_KEYS = ("time_stamp", "time")


def value_fields(schema: StructType = MESSAGE_SCHEMA) -> list[str]:
    """Return the message field names, excluding the event time keys."""
    return [name for name in schema.names if name not in TIME_KEYS]


@built_once
def _parse_message_fields(schema: StructType) -> Column:
    return read_fields(decode_utf8(col("value")), schema)


@built_once
def _event_time(*keys: str) -> Column:
    time_text = coalesce(*keys, lit(None).cast(STRING))
    return F.struct(
        time_text.alias("time_text"), parse_iso_time(time_text).alias("timestamp")
    )


def with_message_values(
    records: DataFrame, schema: StructType = MESSAGE_SCHEMA
) -> DataFrame:
    """Append each record's message fields, leaving the event time as an unparsed string."""
    return expand_struct(records, _parse_message_fields(schema))


def decode(records: DataFrame, schema: StructType = MESSAGE_SCHEMA) -> DataFrame:
    """Parse each topic record's JSON payload and append its fields as columns.

    The record timestamp is renamed to `record_time`, and `timestamp` holds the event time;
    both are timezone-naive UTC. A value that is not a complete UTF-8 JSON object yields null
    fields. `time_text` is retained for validation in `verdict`.
    """
    wire_schema = struct(**field_types(schema) | dict.fromkeys(TIME_KEYS, STRING))
    envelopes = records.withColumn("record_time", to_utc("timestamp")).drop("timestamp")
    return with_event_time(with_message_values(envelopes, wire_schema)).drop(*TIME_KEYS)


def with_event_time(messages: DataFrame) -> DataFrame:
    """Append the raw event time as `time_text` and its parsed UTC value as `timestamp`."""
    return expand_struct(
        messages, _event_time(*(key for key in TIME_KEYS if key in messages.columns))
    )


def event_times(records: DataFrame) -> DataFrame:
    """Decode only the event time, dropping records that have no valid one."""
    return decode(records, struct()).filter(col("timestamp").isNotNull())


def parse_changes(records: DataFrame, uid: Column | None = None) -> DataFrame:
    """Parse each topic record into a typed row keyed by `uid`, a random UUID by default."""
    changes = decode(records).withColumn("uid", uuid() if uid is None else uid)
    return changes.select(*PARSED_CHANGE_SCHEMA.names)


def decode_changes_with_offsets(records: DataFrame) -> DataFrame:
    """Decode each topic record into a typed row keyed by its topic partition and offset."""
    return decode(records).select(*CHANGE_WITH_OFFSET_SCHEMA.names)


@built_once
def verdict() -> Column:
    """Return a decoded record's first validation error, or `accepted`.

    Only invalid payloads are parsed a second time.
    """
    has_missing_field = ~is_complete([*value_fields(), "time_text"])
    return (
        when(coalesce(octet_length("value"), lit(0)) == 0, "empty")
        .when(
            has_missing_field
            & has_schema_mismatch(decode_utf8(col("value")), MESSAGE_SCHEMA),
            "corrupt",
        )
        .when(has_missing_field, "missing_field")
        .when(col("timestamp").isNull(), "bad_timestamp")
        .when(is_too_long(), "too_long")
        .otherwise("accepted")
    )


def is_late(max_delay_micros: int) -> Column:
    """Check whether a decoded record was sent more than `max_delay_micros` after its event time."""
    return coalesce(
        col("record_time") > add_micros("timestamp", max_delay_micros), lit(False)
    )


def encode(messages: DataFrame, schema: StructType = MESSAGE_SCHEMA) -> DataFrame:
    """Serialize each row's message fields into a UTF-8 JSON `value` column."""
    return messages.select(serialize_object(*schema.names).cast(BINARY).alias("value"))


def encode_changes(changes: DataFrame, keep_fraction: bool = True) -> DataFrame:
    """Serialize typed change rows as messages in the producer's format."""
    return encode(
        changes.withColumn("time", format_iso_time("timestamp", keep_fraction))
    )
