"""Helpers for creating and reshaping DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as columns, all null where the struct is null.

    Uses a generator because the optimizer inlines projected expressions into every filter on
    them, which would parse a message once per filtered field. Generators are not duplicated.
    """
    return df.select("*", inline(array(struct_col)))


def top_n_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_by: list[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per group, numbered from 1 in `rank_col`.

    Spark pushes the limit below the shuffle, so each map task emits at most `n` rows per group,
    regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
