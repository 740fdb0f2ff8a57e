"""Column expressions for building request URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    map_keys,
    replace,
    sort_array,
    transform,
    url_encode,
)

# Replacements that convert the form encoding of `url_encode` to RFC 3986 percent-encoding.
_FORM_TO_PERCENT = {"+": "%20", "*": "%2A", "%7E": "~"}


def percent_encode(text: Column) -> Column:
    """Escape every UTF-8 byte other than ASCII letters, digits and `-._~`."""
    encoded = url_encode(text)
    for form_encoded, percent_encoded in _FORM_TO_PERCENT.items():
        encoded = replace(encoded, lit(form_encoded), lit(percent_encoded))
    return encoded


def request_url(url: Column, params: Column) -> Column:
    """Append the `params` map to `url` as a query string sorted by name. Nulls are sent empty."""

    def encode_param(name: Column) -> Column:
        value = coalesce(params[name], lit(""))
        return concat(percent_encode(name), lit("="), percent_encode(value))

    encoded_params = transform(sort_array(map_keys(params)), encode_param)
    return concat(url, lit("?"), array_join(encoded_params, "&"))
