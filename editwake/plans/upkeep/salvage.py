"""Recover changes from messages that a producer serialized incorrectly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, regexp_extract, when

from editwake.functions.json import parse_object, decode_utf8
from editwake.operators.changes import is_complete
from editwake.operators.frames import expand_struct
from editwake.operators.messages import decode
from editwake.schemas import (
    MESSAGE_SCHEMA,
    CHANGE_WITH_OFFSET_SCHEMA,
    STRING,
    struct,
    field_types,
)
from editwake.sources.tables import read_table

_NUMERIC_FIELD_TYPES = {
    name: dtype
    for name, dtype in field_types(MESSAGE_SCHEMA).items()
    if dtype != STRING
}
_INTEGER_PATTERN = r"\A(-?\d+)(?:\.0+)?\z"


def recover_numeric_fields(records: DataFrame) -> DataFrame:
    """Reparse null numeric fields and return the records that become complete.

    A number is recovered if it is quoted, has an all-zero fractional part, or has a lowercased
    key. Values are never inferred or rounded. `repaired` lists the recovered fields to help
    trace the producer.
    """
    payload = decode_utf8(col("value"))
    parsed_fields = F.struct(
        parse_object(
            payload, struct(**{name: STRING for name in _NUMERIC_FIELD_TYPES})
        ).alias("exact"),
        parse_object(
            payload, struct(**{name.lower(): STRING for name in _NUMERIC_FIELD_TYPES})
        ).alias("lower"),
    )
    recovered_cols = {}
    for name, dtype in _NUMERIC_FIELD_TYPES.items():
        raw_value = coalesce(col("exact")[name], col("lower")[name.lower()])
        digits = regexp_extract(raw_value, _INTEGER_PATTERN, 1)
        recovered_cols[name] = coalesce(name, digits.try_cast(dtype))
    repaired_fields = concat_ws(
        ",", *(when(isnull(name), name) for name in _NUMERIC_FIELD_TYPES)
    )
    return (
        expand_struct(
            decode(records).filter(~is_complete(list(_NUMERIC_FIELD_TYPES))),
            parsed_fields,
        )
        .withColumns({"repaired": repaired_fields, **recovered_cols})
        .filter(is_complete())
        .select(*CHANGE_WITH_OFFSET_SCHEMA.names, "repaired")
    )


def salvage_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover changes from retained topic records whose only defects are malformed numeric fields."""
    return recover_numeric_fields(read_table(spark, data_dir, "topic_records"))
