"""Resolve conflicting revision labels by majority vote."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from editwake.workspace import SizedFrame, save


def verdicts(labels: DataFrame) -> SizedFrame:
    """Return the majority `damaging` label per revision, ignoring duplicate rows and dropping ties."""
    vote_margin = count_if("damaging") - count_if(~col("damaging"))
    majority_labels = (
        labels.distinct()
        .groupBy("revisionId")
        .agg(vote_margin.alias("lead"))
        .filter(col("lead") != 0)
        .select("revisionId", (col("lead") > 0).alias("damaging"))
    )
    return save(majority_labels, "verdicts")
