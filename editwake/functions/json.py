"""Strict parsing and serialization of JSON objects."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_zip,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    length,
    lit,
    map_values,
    regexp_replace,
    replace,
    size,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, DataType, IntegralType, MapType, StructType

from editwake.functions.reuse import bind_once
from editwake.schemas import STRING, struct, field_types

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Tags content that this module injects before parsing. Random, so that senders cannot spoof it.
_NUMBER_MARKER = f"m{secrets.token_hex(6)}"

_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)

# Matches parsed values that may be, or may contain, a number reformatted by the parser.
_REFORMATTED_VALUE_PATTERN = r'\A(?:[\[{]|(?:0|-?\d+\.\d+(?:E-?\d+)?|"?-?Infinity"?)\z)'


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(payload.cast(STRING))


def parse_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse exactly one JSON object matching `schema`, returning null for any other input.

    `from_json` stops at the end of the first object and ignores trailing content. To detect that,
    the text is parsed as an array element that must be directly followed by a sentinel element.
    """
    is_struct = isinstance(schema, StructType)
    element_type = (
        struct(**field_types(schema), **{_NUMBER_MARKER: STRING})
        if is_struct
        else schema
    )
    wrapper_schema = struct(**{_NUMBER_MARKER: ArrayType(element_type)}, fault=STRING)
    prefix = lit(f'{{"{_NUMBER_MARKER}":[')
    suffix = lit(f',{{"{_NUMBER_MARKER}":"end"}}]}}')

    def wrap_with_sentinel(text: Column) -> Column:
        # Failed parses are slow, and checking the last character rejects most malformed input.
        may_be_object = text.endswith("}") | text.rlike(r"\}\s+\z")
        return when(may_be_object, concat(prefix, text, suffix))

    def unwrap_object(parsed: Column) -> Column:
        first, second = (get(parsed[_NUMBER_MARKER], index) for index in (0, 1))
        is_valid = second[_NUMBER_MARKER].isNotNull() & parsed["fault"].isNull()
        return when(is_valid, first.dropFields(_NUMBER_MARKER) if is_struct else first)

    return bind_once(
        from_json(
            bind_once(text, wrap_with_sentinel), wrapper_schema, _STRICT_JSON_OPTIONS
        ),
        unwrap_object,
    )


def read_fields(text: Column, schema: StructType) -> Column:
    """Parse one JSON object, setting only the fields with a type mismatch to null.

    Keys are case-sensitive, and duplicate keys use their last value. Numbers in string fields
    keep their original formatting. Returns null if the text is not a complete object. The slower
    second parse runs only if the typed parse fails or may have reformatted a number.
    """

    def null_if_reformatted(values: Column) -> Column:
        return when(~may_have_reformatted_numbers(values, schema), values)

    def cast_fields(values: Column) -> Column:
        fields = (
            _cast_if_type_matches(values[field.name], field.dataType).alias(field.name)
            for field in schema
        )
        return when(values.isNotNull(), F.struct(*fields))

    fast_path = bind_once(parse_object(text, schema), null_if_reformatted)
    return coalesce(
        fast_path, bind_once(_parse_values_as_strings(text, schema), cast_fields)
    )


def may_have_reformatted_numbers(values: Column, schema: StructType) -> Column:
    """Check whether the parser may have reformatted a number in any string field."""
    maybe_reformatted = lit(False)
    for name, data_type in field_types(schema).items():
        if data_type == STRING:
            maybe_reformatted |= values[name].rlike(_REFORMATTED_VALUE_PATTERN)
    return maybe_reformatted.eqNullSafe(True)


def has_schema_mismatch(text: Column, schema: StructType) -> Column:
    """Check whether the text is not a complete JSON object or has a value `read_fields` nulls."""

    def check_field_types(values: Column) -> Column:
        has_mismatch = values.isNull()
        for name, data_type in field_types(schema).items():
            if data_type != STRING:
                has_mismatch |= (
                    values[name].isNotNull()
                    & _cast_if_type_matches(values[name], data_type).isNull()
                )
        return has_mismatch

    return bind_once(_parse_values_as_strings(text, schema), check_field_types)


def protect_numbers(text: Column) -> Column:
    """Replace each JSON number with a marked string so that parsing preserves its formatting."""
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def restore_numbers(value: Column) -> Column:
    """Undo `protect_numbers` in a parsed string value, restoring the original number literals."""
    return regexp_replace(value, f'"{_NUMBER_MARKER}([^"]*)"|\\A{_NUMBER_MARKER}', "$1")


def _parse_values_as_strings(text: Column, schema: StructType) -> Column:
    """Parse every field in `schema` as a string, after applying `protect_numbers`."""
    return parse_object(
        protect_numbers(text), struct(**dict.fromkeys(schema.names, STRING))
    )


def _cast_if_type_matches(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        digits = value.substr(lit(len(_NUMBER_MARKER) + 1), length(value))
        return when(
            value.rlike(rf"\A{_NUMBER_MARKER}-?\d+\z"), digits.try_cast(data_type)
        )
    return restore_numbers(value).try_cast(data_type)


def members(text: Column) -> Column:
    """Return the top-level members of a JSON object as an array of `key` and `marked_value`.

    Duplicate keys use their last value. Returns null if the text is not a complete object. "12"
    and 12 are identical when parsed as strings, so strings are marked by a space after each quote.
    """
    marked_text = replace(text, lit('"'), lit('" '))
    values = map_values(parse_object(marked_text, MapType(STRING, STRING)))

    def deduplicate_keys(pairs: Column) -> Column:
        keys, count = pairs["key"], size(pairs)
        deduped_pairs = F.filter(
            pairs,
            lambda pair, index: ~array_contains(
                F.slice(keys, index + 2, count), pair["key"]
            ),
        )
        return when(size(array_distinct(keys)) == count, pairs).otherwise(deduped_pairs)

    pairs = arrays_zip(
        json_object_keys(text).alias("key"), values.alias("marked_value")
    )
    return bind_once(pairs, deduplicate_keys)


def json_type(marked_value: Column) -> Column:
    """Return the JSON type of a value from `members`. Numbers are `integer` or `decimal`."""
    return (
        when(marked_value.isNull(), "null")
        .when(marked_value.startswith(" "), "string")
        .when(marked_value.rlike(r"\A-?\d+\z"), "integer")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .otherwise("decimal")
    )


def serialize_object(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object, preserving their order and including nulls."""
    return to_json(F.struct(*columns), {"ignoreNullFields": "false"})
