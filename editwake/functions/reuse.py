"""Reuse of large expressions."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, get, transform


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Remember the column that `build` returns for given arguments, which must be hashable.

    Assembling a decoder takes thousands of calls into the JVM, which a stream would otherwise
    repeat on every batch.
    """

    @lru_cache(maxsize=64)
    def remembered(context: SparkContext, *arguments: Hashable) -> Column:
        return build(*arguments)

    @wraps(build)
    def column(*arguments: Hashable) -> Column:
        return remembered(SparkSession.active().sparkContext, *arguments)

    return column


def bind_once(value: Column, result: Callable[[Column], Column]) -> Column:
    """`result(value)`, with `value` computed once however often `result` mentions it."""
    return get(transform(array(value), result), 0)
