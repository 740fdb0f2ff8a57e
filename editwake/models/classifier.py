"""Train, apply and evaluate a binary classifier."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

log = logging.getLogger(__name__)

_NUM_HASH_FEATURES = 1 << 14


class ClassifierMetrics(NamedTuple):
    """Class counts and ROC AUC. `area_under_roc` is None unless both classes are present."""

    positives: int
    negatives: int
    area_under_roc: float | None


def train(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, path: str
) -> PipelineModel:
    """Fit a logistic regression to the labelled rows and save it to `path`.

    String features are categorical, and the `examples` column holds sample weights. One featureless
    row per class is added as a prior, so training succeeds even with a single class or no labels.
    """
    labelled = examples.filter(col(label_col).isNotNull()).select(
        *feature_cols, col(label_col).cast("double").alias("label"), "examples"
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"), lit(1).alias("examples")
    )
    stages = [
        FeatureHasher(
            numFeatures=_NUM_HASH_FEATURES,
            inputCols=list(feature_cols),
            outputCol="features",
        ),
        LogisticRegression(weightCol="examples", regParam=0.01, tol=1e-5),
    ]
    model = Pipeline(stages=stages).fit(
        labelled.unionByName(prior, allowMissingColumns=True)
    )
    model.save(path)
    # Reload: the fitted model references the session, which cannot always be serialized to executors.
    return PipelineModel.load(path)


def with_scores(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `score`, the positive-class probability. Also supports streaming DataFrames."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )


def report_metrics(scored: DataFrame, label_col: str, path: str) -> ClassifierMetrics:
    """Evaluate scores on the labelled rows, log the metrics and write them to `path` as JSON."""
    label = col(label_col)
    positives, negatives = scored.agg(count_if(label), count_if(~label)).first()
    auc = None
    if positives and negatives:
        labelled = scored.filter(label.isNotNull()).withColumn(
            "label", label.cast("double")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
    metrics = ClassifierMetrics(positives, negatives, auc)
    log.info("%s: %s", label_col, metrics)
    metric_cols = (lit(value).alias(name) for name, value in metrics._asdict().items())
    scored.sparkSession.range(1, numPartitions=1).select(*metric_cols).write.json(path)
    return metrics
