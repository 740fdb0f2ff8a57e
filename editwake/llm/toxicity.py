"""Detect toxic passages as the maximal-scoring segments of a text's token log-odds.

A word's score is the log-odds, under a Dirichlet prior, that it or its stem comes from a toxic
text, minus a small per-word penalty. A single pass finds all maximal segments. An extreme value
distribution fitted to the segments of clean examples determines which are significant, and their
total surprisal determines the document's score.
"""

from dataclasses import dataclass
from functools import partial
from math import exp, expm1

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from editwake.llm.corpus import text_or_empty, unpack_documents
from editwake.llm.segments import ExtremeValues, Segment, find_maximal_segments
from editwake.llm.supervision import NUM_BUCKETS, Sigmoid, bounded_sample, class_counts
from editwake.llm.tasks import flat_map_rows, make_scalar_udf, run_starts
from editwake.llm.words import WORD, CharacterIndex, shingle_hashes
from editwake.operators.joins import lookup_join
from editwake.workspace import ScratchSpace

_STEM_LENGTH = 5
_COST_PER_WORD = 0.02

# Longer examples are less informative per word, so they are downweighted to this effective length.
_FULL_WEIGHT_WORDS = 500
# Prior log-odds against a given word discriminating between the classes.
_SHRINKAGE_STRENGTH = 7.0

_RESULT_SCHEMA = (
    "score double, passages array<struct<start: long, end: long, p_value: double>>"
)


def _tokenize_and_hash(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word and stem hash buckets as two rows, plus the word start and end offsets."""
    char_index = CharacterIndex(text)
    starts, ends = char_index.runs(WORD)
    hashes = char_index.hashes(
        starts, np.array([ends, np.minimum(ends, starts + _STEM_LENGTH)])
    )
    hashes[1] += np.uint64(1)
    return hashes.view(np.int64) & (NUM_BUCKETS - 1), starts, ends


def log_odds(
    n_clean: np.ndarray, n_toxic: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Compute smoothed toxic-to-clean log-odds ratios from per-class word counts.

    The prior is one pseudocount, split by the corpus class proportions. The result is scaled by the
    probability that the counts deviate from that split, which shrinks the many rare words to near 0.
    """
    toxic_rate = (n_toxic + toxic_prior) / (n_clean + n_toxic + 1)
    toxic_lift = np.log(toxic_rate / toxic_prior)
    clean_lift = np.log(
        (n_clean + 1 - toxic_prior) / (n_clean + n_toxic + 1) / (1 - toxic_prior)
    )
    log_likelihood_ratio = n_toxic * toxic_lift + n_clean * clean_lift
    return (toxic_lift - clean_lift) * Sigmoid(1.0, -_SHRINKAGE_STRENGTH)(
        log_likelihood_ratio
    )


def _find_toxic_segments(odds: np.ndarray) -> list[Segment]:
    return find_maximal_segments(odds.max(axis=0) - _COST_PER_WORD)


def _total_surprisal(
    null_dist: ExtremeValues, scores: list[float], word_count: int
) -> float:
    return sum(max(0.0, null_dist.surprise(score, word_count)) for score in scores)


@dataclass(frozen=True)
class ToxicityModel:
    """Bucket log-odds (`odds`), segment null distribution (`chance`) and calibration (`sigmoid`)."""

    odds: np.ndarray
    chance: ExtremeValues
    sigmoid: Sigmoid

    def examine(
        self, text: str, significance: float = 0.05
    ) -> tuple[float, list[tuple]]:
        """Return a text's score and its toxic passages as (start, end, p-value), in code points."""
        buckets, starts, ends = _tokenize_and_hash(text)
        segments = _find_toxic_segments(self.odds[buckets])
        passages = []
        for start, end, score in segments:
            p_value = -expm1(-exp(min(-self.chance.surprise(score, len(starts)), 10.0)))
            if p_value < significance:
                passages.append((int(starts[start]), int(ends[end - 1]), p_value))
        total = _total_surprisal(
            self.chance, [segment.score for segment in segments], len(starts)
        )
        return float(self.sigmoid(total)), passages

    def score(self, docs: DataFrame, significance: float = 0.05) -> DataFrame:
        """Add a document-level `score` from 0 to 1 and the significant toxic `passages`.

        Null or empty text gets no passages and the baseline score. Existing columns with these
        names are overwritten. Rows are scored independently, so null ids, duplicate rows and
        empty tables pass through.
        """
        scored = self._with_findings(docs, significance)
        return unpack_documents(
            scored, score=col("found.score"), passages=col("found.passages")
        )

    def keep_clean(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged.

        Texts that score no higher than an empty string show no evidence of toxicity and are always
        kept. This prevents a model trained on too few labels from rejecting everything.
        """
        scored = self._with_findings(docs, significance=0.0)
        score = col("found.score")
        baseline_score, _ = self.examine("")
        return scored.filter((score < threshold) | (score <= baseline_score)).select(
            "row.*"
        )

    def _with_findings(self, docs: DataFrame, significance: float) -> DataFrame:
        score_udf = make_scalar_udf(
            partial(self.examine, significance=significance), _RESULT_SCHEMA
        )
        return docs.select(
            struct("*").alias("row"), score_udf(text_or_empty()).alias("found")
        )


def train_toxicity_model(
    examples: DataFrame, most_rows: int = 20_000, most_chars: int = 64_000_000
) -> ToxicityModel:
    """Train on examples (`text`, `label`), where 1 means toxic; see `get_labelled_texts`.

    Words are counted over all examples, with each near-duplicate cluster counting as one. The
    calibration is fitted on leave-one-out scores for a sample of at most `most_rows` examples and
    `most_chars` characters. With no examples, every score is 0.5.
    """
    with ScratchSpace() as scratch:
        weighted = _downweight_near_duplicates(examples, scratch)
        counts = class_counts(
            weighted, lambda text: _bucket_contributions(_tokenize_and_hash(text)[0])
        )
        toxic_prior = float((counts[1].sum() + 1) / (counts.sum() + 2))
        sample = bounded_sample(weighted, most_rows, most_chars)
        loo_results = (
            _leave_one_out_segments(sample, counts, toxic_prior)
            .toArrow()
            .sort_by("lot")
        )
    labels, word_counts, scores = (
        loo_results[name].to_numpy() for name in ("label", "words", "scores")
    )
    is_clean = labels == 0
    clean_scores = np.concatenate([[], *scores[is_clean]])
    null_dist = ExtremeValues.fit(
        clean_scores, int(word_counts[is_clean].sum()), tail=int(is_clean.sum()) // 2
    )
    totals = np.array(
        [_total_surprisal(null_dist, *row) for row in zip(scores, word_counts)]
    )
    return ToxicityModel(
        log_odds(*counts, toxic_prior), null_dist, Sigmoid.fit(totals, labels)
    )


def _bucket_contributions(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an example's sorted distinct buckets and its contribution to each bucket's count.

    Each distinct word counts once for itself and once for its stem. A stem with many word forms
    can thus be learned from few examples, while repeating a word does not increase its count.
    """
    words, stems = buckets
    pairs = np.sort(words * NUM_BUCKETS + stems)
    unique_buckets, counts = np.unique(
        np.divmod(pairs[run_starts(pairs)], NUM_BUCKETS), return_counts=True
    )
    return unique_buckets, counts * (
        _FULL_WEIGHT_WORDS / max(len(words), _FULL_WEIGHT_WORDS)
    )


def _downweight_near_duplicates(
    examples: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Set `weight` to 1 / cluster size, clustering examples by label and shingle MinHash."""

    def compute_minhash(text: str) -> int:
        return int(shingle_hashes(text, 5).min(initial=np.iinfo(np.int64).max))

    keyed = examples.select("text", "label", xxhash64("text", "label").alias("example"))
    minhash = make_scalar_udf(compute_minhash, "long")(col("text"))
    members = scratch.save(
        keyed.select("example", xxhash64(minhash, "label").alias("family"))
    ).rows
    cluster_sizes = scratch.save(
        members.groupBy("family").count().filter(col("count") > 1)
    )
    duplicate_counts = lookup_join(
        members.distinct(), cluster_sizes, ["family"]
    ).select("example", "count")
    weighted = lookup_join(keyed, scratch.save(duplicate_counts), ["example"], "left")
    return weighted.select(
        "text", "label", (1 / coalesce("count", lit(1))).alias("weight")
    )


def _leave_one_out_segments(
    sample: DataFrame, counts: np.ndarray, toxic_prior: float
) -> DataFrame:
    """Compute each example's segment `scores` with its own contribution removed from `counts`."""

    def score_example(
        sample_hash: int, text: str, label: int, weight: float
    ) -> list[tuple]:
        buckets, word_starts, _ = _tokenize_and_hash(text)
        unique_buckets, values = _bucket_contributions(buckets)
        own_counts = weight * values[unique_buckets.searchsorted(buckets)]
        loo_counts = counts[:, buckets]
        loo_counts[label] = np.maximum(0, loo_counts[label] - own_counts)
        segments = _find_toxic_segments(log_odds(*loo_counts, toxic_prior))
        return [
            (
                sample_hash,
                label,
                len(word_starts),
                [segment.score for segment in segments],
            )
        ]

    df = sample.select("lot", "text", "label", "weight")
    return flat_map_rows(
        df,
        lambda: score_example,
        "lot long, label int, words long, scores array<double>",
    )
