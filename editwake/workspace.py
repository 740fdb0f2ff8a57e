"""Manage intermediate results on storage shared by the whole cluster."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    count,
    lit,
    octet_length,
    transform,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from editwake.folders import ScratchFolder

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_FIELD_BYTES = 8

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("collector", default=None)


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with upper bounds on its row count (`size`) and variable-width bytes (`text_bytes`)."""

    rows: DataFrame
    size: int
    text_bytes: int

    def bounding(self, derived_df: DataFrame, times: int = 1) -> SizedFrame:
        """Wrap `derived_df` with this frame's size bounds multiplied by `times`.

        Each source row must produce at most `times` derived rows, with no new variable-width data.
        """
        return SizedFrame(derived_df, self.size * times, self.text_bytes * times)

    def renamed(self, *names: str) -> SizedFrame:
        return self.bounding(self.rows.toDF(*names))


@dataclass(frozen=True)
class MaterializedFrame(SizedFrame):
    """A DataFrame materialized by `save`. As a context manager, it deletes its files on exit."""

    files: ScratchFolder

    def __enter__(self) -> MaterializedFrame:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.files.remove()

    def replace_with(self, rows: DataFrame) -> MaterializedFrame:
        """Materialize the next iteration's result and delete this one, which must not be read again."""
        next_frame = save(rows, "pass")
        self.files.remove()
        return next_frame


class ScratchSpace(ExitStack):
    """A context manager that deletes the tables saved through it on exit."""

    def save(
        self, rows: DataFrame, label: str = "step", compression: str | None = None
    ) -> MaterializedFrame:
        return self.enter_context(save(rows, label, compression))


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor reaches"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="editwake-"))
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    """Generate a directory or database name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex}"


def _workspace_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark).rstrip('/')}/editwake"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage for a persistent table, model or checkpoint."""
    path = f"{_workspace_folder(spark)}/{unique_name(label)}"
    log.info("%s: %s", label, path)
    return path


def save(
    rows: DataFrame, label: str, compression: str | None = None
) -> MaterializedFrame:
    """Materialize `rows` as Parquet on shared storage and return a frame backed by those files.

    This truncates the lineage in a way that survives executor loss. Size metrics collected during
    the write tell downstream joins whether the result is small enough to broadcast.
    """
    spark = rows.sparkSession
    files = ScratchFolder(spark, _workspace_folder(spark), unique_name(label))
    if stack := _cleanup_stack.get():
        stack.callback(files.remove)
    column_sizes = (
        _variable_width_bytes(col(f"`{field.name}`"), field.dataType)
        for field in rows.schema
    )
    text_bytes = zeroifnull(F.sum(_sum_sizes(column_sizes))).alias("text_bytes")
    metrics = Observation()
    observed_df = rows.observe(metrics, count("*").alias("size"), text_bytes)
    observed_df.write.parquet(files.path, compression=compression)
    return MaterializedFrame(
        spark.read.schema(rows.schema).parquet(files.path), files=files, **metrics.get
    )


def _variable_width_bytes(value: Column, dtype: DataType) -> Column | None:
    """Estimate a value's variable-width size in bytes, or return None for types treated as fixed-width."""
    if isinstance(dtype, StringType | BinaryType):
        return octet_length(value)
    if isinstance(dtype, StructType):
        field_sizes = (
            _variable_width_bytes(value[field.name], field.dataType) for field in dtype
        )
        return _sum_sizes(field_sizes) + _FIELD_BYTES * len(dtype)
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return array_size(value).cast("long") * _FIELD_BYTES
    if isinstance(dtype, ArrayType):
        item_sizes = transform(
            value, lambda x: _sum_sizes([_variable_width_bytes(x, dtype.elementType)])
        )
        return aggregate(
            item_sizes, _sum_sizes([]), lambda acc, x: acc + x + _FIELD_BYTES
        )
    return None


def _sum_sizes(sizes: Iterable[Column | None]) -> Column:
    return sum(
        (zeroifnull(size) for size in sizes if size is not None), lit(0).cast("long")
    )


@contextmanager
def releasing_saved() -> Iterator[None]:
    """On exit, delete every table that this thread saved inside the block.

    A job's result may be backed by those tables, so write or collect it before leaving the block.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def cleanup_saved_tables(spark: SparkSession) -> None:
    """Delete every table saved by this process. Call only when no result still depends on them."""
    ScratchFolder(spark, _workspace_folder(spark)).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
