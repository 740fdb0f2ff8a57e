"""Schemas for each stage of the pipeline, from the feed to the stored table."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def field_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of column name to data type."""
    return {field.name: field.dataType for field in schema}


TOPIC_NAME = "recent_changes"

# VARCHAR length limits of the declared table, in code points.
LENGTH_LIMITS = {"username": 25, "change_type": 10}

# Maps each feed entry key to its field name in the published message.
FEED_KEYS = {
    "title": "title",
    "timestamp": "time",
    "user": "username",
    "type": "change_type",
    "pageid": "pageId",
    "oldlen": "oldsize",
    "newlen": "newsize",
    "revid": "revisionId",
    "old_revid": "old_revisionId",
}

FEED_REQUEST_SCHEMA = struct(
    poll_id=LONG,
    run_id=LONG,
    sent_at=TIMESTAMP,
    url=STRING,
    params=MapType(STRING, STRING),
)

FEED_RESPONSE_SCHEMA = struct(
    poll_id=LONG, received_at=TIMESTAMP, status=INT, body=STRING
)

MESSAGE_SCHEMA = struct(
    title=STRING,
    time=STRING,
    username=STRING,
    change_type=STRING,
    pageId=LONG,
    oldsize=INT,
    newsize=INT,
    revisionId=LONG,
    old_revisionId=LONG,
)

TOPIC_RECORD_SCHEMA = struct(
    key=BINARY,
    value=BINARY,
    topic=STRING,
    partition=INT,
    offset=LONG,
    timestamp=TIMESTAMP,
    timestampType=INT,
)

TOPIC_PARTITION_COLUMNS = ("topic", "partition")
RECORD_POSITION_COLUMNS = (*TOPIC_PARTITION_COLUMNS, "offset")

CONSUMER_COMMIT_SCHEMA = struct(
    epoch_id=LONG, topic=STRING, partition=INT, next_offset=LONG, committed_at=TIMESTAMP
)

# A decoded message. All nine fields form the composite key of a change.
CHANGE_SCHEMA = struct(
    **{
        name: dtype
        for name, dtype in field_types(MESSAGE_SCHEMA).items()
        if name != "time"
    },
    timestamp=TIMESTAMP_NTZ,
)
CHANGE_FIELDS = tuple(CHANGE_SCHEMA.names)

PARSED_CHANGE_SCHEMA = struct(
    **field_types(CHANGE_SCHEMA[:-1]), uid=STRING, timestamp=TIMESTAMP_NTZ
)

CHANGE_WITH_OFFSET_SCHEMA = struct(
    topic=STRING, partition=INT, offset=LONG, **field_types(CHANGE_SCHEMA)
)

REJECTED_RECORD_SCHEMA = struct(
    topic=STRING,
    partition=INT,
    offset=LONG,
    record_time=TIMESTAMP_NTZ,
    value=BINARY,
    reason=STRING,
)

# Size columns are 64-bit in tables but 32-bit in messages.
WIDE_SIZE_TYPES = {"oldsize": LONG, "newsize": LONG}
WIDE_CHANGE_SCHEMA = struct(**field_types(CHANGE_SCHEMA) | WIDE_SIZE_TYPES)
WIDE_CHANGE_WITH_OFFSET_SCHEMA = struct(
    **field_types(CHANGE_WITH_OFFSET_SCHEMA) | WIDE_SIZE_TYPES
)

STORED_CHANGE_SCHEMA = struct(**field_types(WIDE_CHANGE_SCHEMA), uid=STRING)

DECLARED_CHANGE_SCHEMA = struct(
    **field_types(STORED_CHANGE_SCHEMA)
    | {name: VarcharType(limit) for name, limit in LENGTH_LIMITS.items()}
)

REVISION_LABEL_SCHEMA = struct(revisionId=LONG, damaging=BOOLEAN, reviewed_at=TIMESTAMP)

ACCOUNT_LABEL_SCHEMA = struct(username=STRING, is_bot=BOOLEAN)

NAMESPACE_SCHEMA = struct(prefix=STRING, ns=LONG, is_talk=BOOLEAN)

LOG_ENTRY_SCHEMA = struct(
    logid=LONG,
    log_type=STRING,
    log_action=STRING,
    title=STRING,
    target_title=STRING,
    username=STRING,
    pageId=LONG,
    timestamp=TIMESTAMP_NTZ,
)

# One request attempt for a page of historical changes, with its response.
CURSOR_REQUEST_SCHEMA = struct(
    request_id=LONG,
    sent_at=TIMESTAMP,
    rcstart=STRING,
    rcend=STRING,
    rccontinue=STRING,
    status=INT,
    body=STRING,
)
