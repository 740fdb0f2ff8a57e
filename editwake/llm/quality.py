"""Quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

A text is represented by its set of hashed n-grams, each scaled by its log-count ratio between good
and bad texts. Features include both token n-grams and token shape n-grams. Shapes generalize to
words and languages missing from the training data.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from editwake.llm.corpus import text_or_empty
from editwake.llm.supervision import NUM_BUCKETS, Sigmoid, bounded_sample, class_counts
from editwake.llm.tasks import make_scalar_udf, run_starts
from editwake.llm.words import SIGN, WORD, CharacterIndex, ngram_hashes

_LONGEST_TOKEN_GRAM, _LONGEST_SHAPE_GRAM = 2, 6
_BUCKET_SHIFT = np.uint64(65 - NUM_BUCKETS.bit_length())

# Minimum document frequency. Rarer n-grams would only memorize individual examples.
_MIN_EXAMPLES = 3
_TOLERANCE = 0.1


def ngram_buckets(text: str) -> np.ndarray:
    """Return the distinct hash buckets of a text's token and shape n-grams.

    A token's shape includes whether it repeats the previous token.
    """
    char_index = CharacterIndex(text)
    starts, ends = char_index.runs(WORD | SIGN)
    tokens = char_index.hashes(starts, ends)
    shapes = np.bitwise_or.reduceat(char_index.kinds, starts) * np.uint64(
        2
    ) + run_starts(tokens)
    ngrams = ngram_hashes(tokens, _LONGEST_TOKEN_GRAM) + ngram_hashes(
        shapes, _LONGEST_SHAPE_GRAM
    )
    buckets = np.sort((np.concatenate(ngrams) >> _BUCKET_SHIFT).astype(np.int32))
    return buckets[run_starts(buckets)]


def _normalize_features(ratios: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Scale a text's features to roughly unit L2 norm so that long texts get no extra weight."""
    values = ratios[buckets]
    return values / np.sqrt(1 + values @ values)


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log-count `ratios` and SVM `weights`, with a `sigmoid` to calibrate the margin."""

    ratios: np.ndarray
    weights: np.ndarray
    sigmoid: Sigmoid

    def score_text(self, text: str) -> float:
        buckets = ngram_buckets(text)
        return float(
            self.sigmoid(
                float(_normalize_features(self.ratios, buckets) @ self.weights[buckets])
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a document-level `score` from 0 to 1, overwriting any existing `score` column.

        Null or empty text has no features and is scored by the bias alone. Rows are scored
        independently, so null ids, duplicate rows and empty tables pass through.
        """
        return docs.withColumn(
            "score", make_scalar_udf(self.score_text, "double")(text_or_empty())
        )


def train_quality_model(
    examples: DataFrame,
    cost: float = 10.0,
    most_rows: int = 10_000,
    most_chars: int = 32_000_000,
) -> QualityModel:
    """Train on (`text`, `label`) examples, where label 1 means good; see `get_labelled_texts`.

    Log-count ratios are computed over all examples. The SVM is fitted on a sample limited to
    `most_rows` rows and `most_chars` characters. With no examples, every score is 0.5.
    """
    weighted_examples = examples.withColumn("weight", lit(1.0))
    counts = class_counts(weighted_examples, lambda text: (ngram_buckets(text), 1.0))
    ratios = log_count_ratios(counts)
    features = make_scalar_udf(ngram_buckets, "array<int>")(col("text")).alias(
        "buckets"
    )
    sample = bounded_sample(examples, most_rows, most_chars).select(
        "lot", "label", features
    )
    table = sample.toArrow()
    order = np.argsort(table["lot"].to_numpy())
    rows = [table["buckets"][row].values.to_numpy() for row in order]
    rows, labels = [row[ratios[row] != 0] for row in rows], table["label"].to_numpy()[
        order
    ]
    values = [_normalize_features(ratios, row) for row in rows]
    weights, bias = dual_coordinate_descent(rows, values, 2.0 * labels - 1, cost)
    margins = np.array(
        [value @ weights[row] + bias for row, value in zip(rows, values)]
    )
    # Use only the fitted slope so that a score of 0.5 stays on the SVM decision boundary.
    slope = max(1.0, Sigmoid.fit(margins, labels).slope)
    return QualityModel(ratios, weights, Sigmoid(slope, slope * bias))


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute each bucket's log ratio of smoothed relative frequency in class 1 to class 0."""
    is_frequent = counts.sum(axis=0) >= _MIN_EXAMPLES
    smoothed = counts[:, is_frequent] + 1
    frequencies = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(counts.shape[1], np.float32)
    ratios[is_frequent] = np.log(frequencies[1] / frequencies[0])
    return ratios


def dual_coordinate_descent(
    rows: list[np.ndarray],
    values: list[np.ndarray],
    signed_labels: np.ndarray,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize hinge loss on sparse rows (Hsieh et al., 2008).

    Uses shrinking: rows whose dual variable did not change are skipped until the next full pass.
    Convergence is always confirmed by a full pass.
    """
    weights = np.zeros(NUM_BUCKETS, np.float32)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [1 + value @ value for value in values]
    rng = np.random.default_rng(0)
    active_set = range(len(rows))
    while True:
        max_violation, updated_indices = 0.0, []
        for i in rng.permutation(active_set):
            gradient = signed_labels[i] * (values[i] @ weights[rows[i]] + bias) - 1
            step = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[rows[i]] += step * signed_labels[i] * values[i]
                bias += step * signed_labels[i]
                max_violation = max(max_violation, abs(step) * hessian_diag[i])
                updated_indices.append(i)
        if max_violation < _TOLERANCE and len(active_set) == len(rows):
            return weights, float(bias)
        active_set = range(len(rows)) if max_violation < _TOLERANCE else updated_indices
