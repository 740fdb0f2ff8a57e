"""Flatten nested feed response bodies into rows, without shuffles or Python UDFs."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    exists,
    json_object_keys,
    posexplode_outer,
    regexp_replace,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from editwake.functions.json import (
    may_have_reformatted_numbers,
    parse_object,
    protect_numbers,
    read_fields,
    restore_numbers,
)
from editwake.functions.reuse import built_once, bind_once
from editwake.schemas import FEED_KEYS, MESSAGE_SCHEMA, STRING, struct


@dataclass(frozen=True)
class FeedLayout:
    """The path to a response's entry list and the mapping from entries to messages.

    `keys` maps each required entry key to its field in the `message` schema.
    """

    list_path: Sequence[str]
    keys: Mapping[str, str]
    message: StructType

    @property
    def entry(self) -> StructType:
        return struct(
            **{key: self.message[name].dataType for key, name in self.keys.items()}
        )


RECENT_CHANGES = FeedLayout(("query", "recentchanges"), FEED_KEYS, MESSAGE_SCHEMA)


def get_value_at_path(
    body: Column, path: Sequence[str], data_type: DataType = STRING
) -> Column:
    """Extract the JSON value at `path`, or null if it is missing or the body is malformed."""
    schema = reduce(
        lambda inner, key: struct(**{key: inner}), reversed(path), data_type
    )
    return reduce(operator.getitem, path, parse_object(body, schema))


@built_once
def _parse_entries(
    path: tuple[str, ...], schema: StructType, limit: int | None
) -> Column:
    """Parse each entry in a body into its `values`, plus its `keys` if a value may be a JSON null.

    Most bodies are parsed in a single pass. Those with a null or a type mismatch fall back to
    per-entry parsing, which isolates malformed entries and distinguishes missing keys from nulls.
    """
    body = col("body")

    def extract_entries(json_text: Column, element_type: DataType) -> Column:
        entries = get_value_at_path(json_text, path, ArrayType(element_type))
        return entries if limit is None else F.slice(entries, 1, limit)

    def parse_entry(entry: Column) -> Column:
        values = read_fields(entry, schema)
        keys = json_object_keys(entry)
        return F.struct(values.alias("values"), keys.alias("keys"))

    def null_if_reformatted(entries: Column) -> Column:
        return when(
            ~exists(entries, lambda entry: may_have_reformatted_numbers(entry, schema)),
            entries,
        )

    fast_path = arrays_zip(
        bind_once(
            extract_entries(when(~body.contains("null"), body), schema),
            null_if_reformatted,
        ).alias("values"),
        array().cast(ArrayType(ArrayType(STRING))).alias("keys"),
    )
    # Pad string elements that start with "{" so they are not mistaken for objects once unquoted.
    padded_body = when(
        body.contains('"{'), regexp_replace(body, r'([\[,]\s*")\{', "$1 {")
    )
    raw_entries = transform(
        extract_entries(protect_numbers(padded_body.otherwise(body)), STRING),
        lambda entry: when(entry.startswith("{"), restore_numbers(entry)),
    )
    return coalesce(fast_path, transform(raw_entries, parse_entry))


def read_entries(
    responses: DataFrame,
    schema: StructType,
    limit: int | None = None,
    path: Sequence[str] = RECENT_CHANGES.list_path,
) -> DataFrame:
    """Explode each response's first `limit` entries into rows with their `position` and values.

    A response without entries yields one row of nulls. The `entry` column is used by `has_key`.
    """
    if limit is not None and limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    entries = posexplode_outer(_parse_entries(tuple(path), schema, limit))
    return responses.select("*", entries.alias("position", "entry")).select(
        "*", "entry.values.*"
    )


def has_key(key: str) -> Column:
    """Check whether the entry contains `key` from the read schema, even if its value is null."""
    return col(key).isNotNull() | array_contains("entry.keys", key).eqNullSafe(True)


def is_valid_entry(layout: FeedLayout = RECENT_CHANGES) -> Column:
    """Check whether the entry is an object with all required keys."""
    return reduce(operator.and_, map(has_key, layout.keys))


def flatten(
    responses: DataFrame, layout: FeedLayout = RECENT_CHANGES, limit: int | None = None
) -> DataFrame:
    """Flatten each response's first `limit` entries to message fields, `position` and `usable`."""
    return read_entries(responses, layout.entry, limit, layout.list_path).select(
        *responses.columns,
        "position",
        *(col(key).alias(name) for key, name in layout.keys.items()),
        is_valid_entry(layout).alias("usable"),
    )


def find_invalid_responses(
    responses: DataFrame, layout: FeedLayout = RECENT_CHANGES
) -> DataFrame:
    """Return responses whose latest entry cannot be published, with a `reason` and `detail`."""
    body, reason = col("body"), col("reason")
    is_list_missing = get_value_at_path(
        body, layout.list_path, ArrayType(STRING)
    ).isNull()
    failure_reason = (
        when(col("entry.values").isNotNull(), "missing_keys")
        .when(col("position").isNotNull(), "bad_entry")
        .when(body.isNull() | (body == ""), "empty")
        .when(parse_object(body, struct(error=STRING)).isNull(), "not_json")
        .when(~is_list_missing, "no_changes")
        .when(array_contains(json_object_keys(body), "error"), "api_error")
        .otherwise("no_list")
    )
    missing_keys = concat_ws(",", *(when(~has_key(key), key) for key in layout.keys))
    error_code = get_value_at_path(body, ("error", "code"))
    detail = when(reason == "missing_keys", missing_keys).when(
        reason == "api_error", error_code
    )
    return (
        read_entries(responses, layout.entry, 1, layout.list_path)
        .filter(~is_valid_entry(layout))
        .withColumn("reason", failure_reason)
        .select(*responses.columns, "reason", detail.alias("detail"))
    )
