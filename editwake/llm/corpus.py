"""Shared helpers for operators on document tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from editwake.operators.joins import lookup_join
from editwake.sources.tables import table_path
from editwake.workspace import SizedFrame

DOCUMENT_KEY = ("doc", "version")

_NULL_ID_SENTINEL = 2**63 - 1


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def document_key() -> dict[str, Column]:
    """Return the composite document key: `doc_id`, with nulls sorting last, and a text hash."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return dict(zip(DOCUMENT_KEY, (doc_id, xxhash64(text_or_empty()))))


def pack_and_join(
    docs: DataFrame, lookup: SizedFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Pack each row of `docs` into a `row` struct and left join `lookup` on `join_keys`.

    Packing prevents name collisions between the input columns and the operator's own.
    """
    keyed_df = docs.select(
        struct("*").alias("row"), *(join_keys[name].alias(name) for name in join_keys)
    )
    return lookup_join(keyed_df, lookup, list(join_keys), "left")


def unpack_documents(df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the `row` struct into document columns, adding or replacing `columns`."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def bottom_k_sample(df: DataFrame, among: int, most: int) -> DataFrame:
    """Return up to `most` distinct rows with the smallest `lot` hashes, in ascending order.

    `among` is the approximate input row count. Filtering before the shuffle and deduplicating
    limit the final sort to about twice `most` rows, even if a sampled row has many duplicates.
    """
    hash_threshold = -(2**63) + (2**64 - 1) * min(2 * most + 50, among) // max(among, 1)
    return df.filter(col("lot") <= hash_threshold).distinct().orderBy("lot").limit(most)
