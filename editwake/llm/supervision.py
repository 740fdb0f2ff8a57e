"""Shared classifier utilities: labelled examples, feature counts, sampling and calibration."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, xxhash64

from editwake.llm.corpus import bottom_k_sample, text_or_empty
from editwake.llm.tasks import slice_batches
from editwake.operators.joins import lookup_join
from editwake.workspace import save

NUM_BUCKETS = 1 << 21

# Maps a text to its distinct hash buckets and the feature value for each.
FeatureExtractor = Callable[[str], tuple[np.ndarray, np.ndarray | float]]


def get_labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return the `text` and `label` of documents labelled 0 or 1 in `labels[label_col]`.

    Other label values, null ids and documents with conflicting labels are dropped. The result is
    materialized so that training passes do not rescan the whole corpus.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter("label in (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("greatest"))
        .filter("label = greatest")
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    with save(consistent_labels.drop("greatest"), "labels") as doc_labels:
        return save(
            lookup_join(texts, doc_labels, ["doc_id"]), "examples", compression="zstd"
        ).rows


def class_counts(examples: DataFrame, extract_features: FeatureExtractor) -> np.ndarray:
    """Sum the features of all examples (`text`, `label`, `weight`) by label and bucket."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, NUM_BUCKETS))
        for batch in slice_batches(batches):
            for text, label, weight in zip(*batch.to_pydict().values()):
                buckets, values = extract_features(text)
                sums[label, buckets] += weight * values
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": indices, "amount": sums.ravel()[indices]})

    partial_sums = examples.select("text", "label", "weight").mapInArrow(
        sum_partition, "cell long, amount double"
    )
    indices, values = partial_sums.groupBy("cell").sum("amount").toArrow().columns
    counts = np.zeros(2 * NUM_BUCKETS, np.float32)
    counts[indices.to_numpy()] = values.to_numpy()
    return counts.reshape(2, NUM_BUCKETS)


def bounded_sample(examples: DataFrame, most_rows: int, most_chars: int) -> DataFrame:
    """Sample the distinct examples with the lowest hash (`lot`), within row and character limits."""
    hashed = examples.withColumn("lot", xxhash64("text", "label"))
    with save(
        hashed.select("lot", length("text").alias("chars")).distinct(), "lots"
    ) as sizes:
        candidates = bottom_k_sample(sizes.rows, sizes.size, most_rows).toArrow()
    hashes, lengths = (column.to_numpy() for column in candidates.columns)
    within_limit = lengths <= most_chars
    hashes = hashes[within_limit][lengths[within_limit].cumsum() <= most_chars]
    is_sampled = col("lot") <= int(hashes[-1]) if len(hashes) else lit(False)
    return hashed.filter(is_sampled & (length("text") <= most_chars)).dropDuplicates(
        ["lot"]
    )


@dataclass(frozen=True)
class Sigmoid:
    """Logistic function that maps a raw score to the probability of label 1."""

    slope: float
    intercept: float

    def __call__(self, scores):
        return np.exp(-np.logaddexp(0.0, -(self.slope * scores + self.intercept)))

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Sigmoid":
        """Fit by Platt scaling (1999). Label smoothing keeps the fit finite on separable data."""
        n_pos = labels.sum()
        n_neg = len(labels) - labels.sum()
        targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
        design, params = np.column_stack([scores, np.ones(len(scores))]), np.zeros(2)

        def loss(params: np.ndarray) -> float:
            return (
                np.logaddexp(0.0, design @ params) - targets * (design @ params)
            ).sum()

        while True:
            probs = cls(*params)(scores)
            hessian = design.T @ (
                design * (probs * (1 - probs))[:, None]
            ) + 1e-6 * np.eye(2)
            step = np.linalg.solve(hessian, design.T @ (probs - targets))
            candidates = (params - step / 2**halvings for halvings in range(30))
            next_params = next(
                (c for c in candidates if loss(c) < loss(params) - 1e-9), None
            )
            if next_params is None:
                return cls(*map(float, params))
            params = next_params
