"""Unsupervised segmentation of editors by edit volume and breadth."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
)

from editwake.functions.times import day_of
from editwake.operators.changes import distinct_edits, size_change
from editwake.sources.tables import read_table
from editwake.workspace import save

MEASURES = ("edits", "pages", "active_days", "bytes_changed")


def segment_editors(
    changes: DataFrame, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Return each editor's activity metrics and k-means `segment`, numbered by rising activity.

    Metrics are log-transformed and standardised. Editors with identical metrics are clustered as
    one weighted point. K-means runs with `num_runs` seeds, and the lowest-cost model is used.
    """
    activity = (
        distinct_edits(changes)
        .groupBy("username")
        .agg(
            count("*").alias("edits"),
            count_distinct("pageId").alias("pages"),
            count_distinct(day_of("timestamp")).alias("active_days"),
            F.sum(F.abs(size_change())).alias("bytes_changed"),
        )
    )
    editors = save(activity, "editor_activity").rows
    points = save(
        editors.groupBy(*MEASURES).count().sortWithinPartitions(*MEASURES), "points"
    )
    if points.size < 2:
        return editors.withColumn("segment", lit(0))

    features = _standardise_features(editors)
    training_df = points.rows.withColumn("features", features)
    # The block solver fails if there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments, weightCol="count", maxIter=50, tol=0.01, solver="row"
    )
    models = (kmeans.fit(training_df, {kmeans.seed: seed}) for seed in range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    activity_levels = [
        (centroid.sum(), i) for i, centroid in enumerate(best_model.clusterCenters())
    ]
    segment_ids = lit(
        [sorted(activity_levels).index(level) for level in activity_levels]
    )
    return best_model.transform(editors.withColumn("features", features)).select(
        *editors.columns, segment_ids[F.col("prediction")].alias("segment")
    )


def _standardise_features(editors: DataFrame) -> Column:
    log_cols = [log1p(name) for name in MEASURES]
    stats = editors.agg(*(array(avg(col), stddev_pop(col)) for col in log_cols)).first()
    return array_to_vector(
        array(
            *(
                (col - mean) / (stddev or 1.0)
                for col, (mean, stddev) in zip(log_cols, stats)
            )
        )
    )


def editor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the editors in `stored_changes` into five segments."""
    return segment_editors(read_table(spark, data_dir, "stored_changes"))
