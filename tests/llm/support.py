"""Helpers for building and checking small test corpora. All generated text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from editwake.sources.tables import table_path

DOCUMENT_ARROW_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "row key doc version id bytes salt block count lot weight label found lines a.b".split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) tuples.

    The result has extra columns whose names deliberately collide with the operators' internal ones.
    """
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_ARROW_SCHEMA.names, row)) for row in rows],
        DOCUMENT_ARROW_SCHEMA,
    )
    extra_columns = {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    tags = create_map(lit("tag"), lit(1))
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(extra_columns | {"tags": tags})
    )


def has_its_extras(row) -> bool:
    return all(row[name] == f"own {name}" for name in CONFLICTING_COLUMN_NAMES) and row[
        "tags"
    ] == {"tag": 1}


def prose(seed: int, num_words: int) -> str:
    """Generate deterministic text whose words have two or three random syllables."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeioué"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(statement).fetchall()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
