"""Licence detection: classify paragraphs with logistic regression and confirm against templates.

The features are the unigrams and bigrams of known notices, stored sparsely regardless of paragraph
length. The scan uses only projections of built-in functions, so it needs no shuffle.
"""

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise, product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_remove,
    array_sort,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    crc32,
    exists,
    exp,
    explode,
    flatten,
    from_json,
    get,
    inline,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from editwake.functions.reuse import bind_once
from editwake.llm.corpus import bottom_k_sample, text_or_empty, unpack_documents
from editwake.llm.licence_notices import (
    LICENCE_NAMES,
    UNKNOWN,
    examples,
    get_family_templates,
)
from editwake.operators.joins import broadcast_if_small
from editwake.workspace import SizedFrame, ScratchSpace

FAMILIES = [UNKNOWN, *LICENCE_NAMES]

_WORD_TABLE_SIZE = 1024
_VARIANTS = 8
_CALIBRATION_VARIANTS = 2
_FEATURE_DROPOUT_PERCENT = 5


def _extract_ngrams(text: str) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return {*zip(words), *pairwise(words)}


# Unigrams sort before bigrams.
_NGRAM_VOCABULARY = sorted(
    sorted({ngram for text, _ in examples() for ngram in _extract_ngrams(text)}),
    key=len,
)
_NGRAM_TO_FEATURE = {
    ngram: feature_id for feature_id, ngram in enumerate(_NGRAM_VOCABULARY)
}


def _nested_literal(value: list, item_type: str) -> Column:
    """Build a nested literal from JSON, which takes one Spark call and is parsed during planning."""
    return from_json(lit(json.dumps(value)), f"array<{item_type}>")


def features(paragraph: Column) -> Column:
    """Return the distinct feature IDs of a paragraph."""
    return _lookup_ngram_features(paragraph, _union_features)


def _union_features(singles: Column, pairs: Column) -> Column:
    return array_compact(array_union(singles, pairs))


def _lookup_ngram_features(
    paragraph: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Look up unigram and bigram feature IDs in small hash tables and pass them to `combine`.

    Both arrays have one entry per word, with nulls for out-of-vocabulary n-grams.
    """
    buckets = [{} for _ in range(_WORD_TABLE_SIZE)]
    bigrams_by_word = defaultdict(dict)
    for (word, *rest), feature_id in _NGRAM_TO_FEATURE.items():
        if rest:
            bigrams_by_word[word][rest[0]] = feature_id
        else:
            buckets[zlib.crc32(word.encode()) % _WORD_TABLE_SIZE][word] = feature_id
    unigram_table = _nested_literal(buckets, "map<string, int>")
    bigram_table = _nested_literal(
        [bigrams_by_word[g[0]] for g in _NGRAM_VOCABULARY if len(g) == 1],
        "map<string, int>",
    )

    def lookup_unigram(word: Column) -> Column:
        return get(unigram_table, (crc32(word) % _WORD_TABLE_SIZE).cast("int"))[word]

    def lookup_ngrams(words: Column) -> Column:
        def add_bigrams(singles: Column) -> Column:
            pairs = transform(
                singles, lambda word_id, i: bigram_table[word_id][get(words, i + 1)]
            )
            return bind_once(pairs, lambda bigram_ids: combine(singles, bigram_ids))

        return bind_once(transform(words, lookup_unigram), add_bigrams)

    return bind_once(split(lower(paragraph), r"[^\p{L}\p{N}]+"), lookup_ngrams)


def _non_null_runs(values: Column) -> Column:
    """Return an array of indices for each run of consecutive non-null `values`."""

    def group_into_runs(indices: Column) -> Column:
        starts = F.filter(indices, lambda i: get(values, i - 1).isNull())
        ends = F.filter(indices, lambda i: get(values, i + 1).isNull())
        return zip_with(starts, ends, lambda start, end: sequence(start, end))

    positions = transform(values, lambda value, i: when(value.isNotNull(), i))
    return bind_once(array_compact(positions), group_into_runs)


def _extract_features_and_phrases(text: Column) -> Column:
    """Extract features for the whole text (`found`) and each run of known bigrams (`phrases`)."""

    def build_struct(singles: Column, pairs: Column) -> Column:
        def get_phrase_features(run: Column) -> Column:
            ngram_ids = transform(
                run, lambda i: array(singles[i], pairs[i], singles[i + 1])
            )
            return array_distinct(flatten(ngram_ids))

        phrases = array_distinct(transform(_non_null_runs(pairs), get_phrase_features))
        return struct(
            _union_features(singles, pairs).alias("found"), phrases.alias("phrases")
        )

    return _lookup_ngram_features(text, build_struct)


def template_similarity(feature_ids: Column, family: Column) -> Column:
    """Return the highest fraction of any `family` template's features present in `feature_ids`."""
    template_features = [
        [
            sorted(map(_NGRAM_TO_FEATURE.get, _extract_ngrams(text)))
            for text in get_family_templates(name)
        ]
        for name in FAMILIES
    ]
    scores = transform(
        _nested_literal(template_features, "array<array<int>>")[family],
        lambda template: size(array_intersect(template, feature_ids)) / size(template),
    )
    return zeroifnull(array_max(scores))


def _softmax(
    logits: Column, sharpness: Column | float, unknown_offset: Column | float
) -> Column:
    def exponentiate(logit: Column, family: Column) -> Column:
        return exp(logit * sharpness + when(family == 0, unknown_offset).otherwise(0.0))

    def normalize(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return bind_once(
            total, lambda denominator: transform(values, lambda x: x / denominator)
        )

    return bind_once(transform(logits, exponentiate), normalize)


def _argmax(values: Column) -> Column:
    return (array_position(values, array_max(values)) - 1).cast("int")


def _filter_confirmed(notices: Column) -> Column:
    return F.filter(notices, lambda notice: notice["confirmed"])


def _deduplicate_by_family(notices: Column) -> Column:
    families = notices["family"]
    return F.filter(
        notices, lambda notice, i: array_position(families, notice["family"]) == i + 1
    )


def _block_paragraphs(block: Column) -> Column:
    return transform(block, lambda i: col("paragraphs")[i])


def _build_paragraph_windows(block: Column) -> Column:
    """Return the paragraphs indexed by `block`, then their concatenation (empty if only one)."""
    joined = when(size(block) > 1, array_join(_block_paragraphs(block), " ")).otherwise(
        ""
    )
    return concat(_block_paragraphs(block), array(joined))


def _transform_windows(df: DataFrame, step: Callable[[Column], Column]) -> DataFrame:
    return df.withColumn(
        "windows", transform("windows", lambda windows: transform(windows, step))
    )


def _candidate_feature_sets(window: Column) -> Column:
    """Return a feature set per predicted family, excluding competing phrases, then the full set.

    Family probabilities sum to 1, so one notice would otherwise mask another. Template matching
    alone is also ambiguous: the LGPL's name contains most of the GPL's.
    """
    feature_ids, phrases, families = (
        window[name] for name in ("found", "phrases", "families")
    )

    def exclude_other_families(family: Column) -> Column:
        compatible = F.filter(phrases, lambda _, i: families[i].isin(0, family))
        return array_union(
            array_except(feature_ids, flatten(phrases)), flatten(compatible)
        )

    candidates = array_remove(array_distinct(families), 0)
    return concat(transform(candidates, exclude_other_families), array(feature_ids))


def _block_notices(block: Column, by_window: Column) -> Column:
    """Return a block's notices with paragraph indices. Wrapped notices override partial matches."""
    paragraph_notices = _filter_confirmed(flatten(F.slice(by_window, 1, size(block))))
    joined_notices = _filter_confirmed(by_window[size(block)])

    def add_paragraph_index(notice: Column, i: Column) -> Column:
        names = ("family", "probability", "likeness", "confirmed")
        return struct(
            block[i].alias("paragraph"), *(notice[name].alias(name) for name in names)
        )

    def get_paragraph_notices(_: Column, i: Column) -> Column:
        return transform(by_window[i], lambda notice: add_paragraph_index(notice, i))

    def assign_paragraph(notice: Column) -> Column:
        family = (array_position(lit(FAMILIES), notice["family"]) - 1).cast("int")
        feature_sets = transform(_block_paragraphs(block), features)
        similarities = transform(
            feature_sets, lambda ids: template_similarity(ids, family)
        )
        return add_paragraph_index(notice, bind_once(similarities, _argmax))

    def exclude_families(notices: Column, excluded: Column) -> Column:
        return F.filter(
            notices, lambda n: ~array_contains(excluded["family"], n["family"])
        )

    def merge_wrapped(wrapped: Column) -> Column:
        def should_keep(notice: Column) -> Column:
            in_other_paragraph = ~array_contains(
                wrapped["paragraph"], notice["paragraph"]
            )
            return in_other_paragraph | array_contains(
                joined_notices["family"], notice["family"]
            )

        candidates = exclude_families(
            flatten(transform(block, get_paragraph_notices)), wrapped
        )
        return sort_array(concat(F.filter(candidates, should_keep), wrapped))

    return bind_once(
        transform(
            exclude_families(joined_notices, paragraph_notices), assign_paragraph
        ),
        merge_wrapped,
    )


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated logistic regression model with `weights` indexed by feature, then family."""

    weights: list[list[float]]
    intercepts: list[float]
    sharpness: float = 1.0
    unknown_offset: float = 0.0

    def logits(self, feature_ids: Column) -> Column:
        weights = _nested_literal(self.weights, "array<double>")
        return aggregate(
            feature_ids,
            _nested_literal(self.intercepts, "double"),
            lambda acc, feature_id: zip_with(
                acc, weights[feature_id], lambda a, b: a + b
            ),
        )

    def scan(
        self, docs: DataFrame, separator: str = "\n", min_similarity: float = 0.8
    ) -> DataFrame:
        """Add each document's `notices`, confirmed `licences` and most probable `licence`.

        Text is split into paragraphs on the `separator` regex. Each notice holds a `paragraph`
        index, the predicted `family`, its `probability` and its template similarity (`likeness`).
        It is `confirmed` if the similarity is at least `min_similarity`. Ties go to the earlier
        paragraph, and a document with no confirmed notice gets the licence `unknown`.

        A paragraph can name several families, so each is also scored without the others' phrases.
        A notice can wrap across paragraphs, so consecutive non-blank paragraphs are also scored
        together. A family confirmed only that way is assigned to the most similar paragraph.

        Null and empty texts have no notices. Existing output columns are replaced. Rows are
        processed independently, so null IDs, duplicate rows and empty tables pass through.
        """

        paragraphs = transform(
            split(text_or_empty(), separator), lambda p: when(p.rlike(r"\S"), p)
        )
        df = (
            docs.select(
                struct("*").alias("row"), explode(array(paragraphs)).alias("paragraphs")
            )
            .withColumn("blocks", _non_null_runs(col("paragraphs")))
            .withColumn("windows", transform("blocks", _build_paragraph_windows))
        )
        # Apply the steps separately: one expression would be too deeply nested for Spark to resolve.
        for step in (
            _extract_features_and_phrases,
            self._with_families,
            _candidate_feature_sets,
            lambda feature_sets: self._notices(feature_sets, min_similarity),
            _deduplicate_by_family,
        ):
            df = _transform_windows(df, step)
        notices = flatten(zip_with("blocks", "windows", _block_notices))
        confirmed = _filter_confirmed(col("notices"))
        sort_keys = transform(
            confirmed,
            lambda notice: struct(
                notice["probability"], -notice["paragraph"], notice["family"]
            ),
        )
        return unpack_documents(
            df.select("row", explode(array(notices)).alias("notices")),
            licence=coalesce(array_max(sort_keys)["family"], lit(UNKNOWN)),
            licences=array_sort(array_distinct(confirmed["family"])),
            notices=col("notices"),
        )

    def _with_families(self, window: Column) -> Column:
        """Classify each phrase in the window independently and add the results as `families`."""
        probabilities = transform(window["phrases"], self._chances)
        return window.withField("families", transform(probabilities, _argmax))

    def _notices(self, feature_sets: Column, min_similarity: float) -> Column:
        """Return a window's confirmed notices, plus any notice for its last (full) feature set."""
        notices = transform(feature_sets, lambda ids: self._notice(ids, min_similarity))
        last_index = size(feature_sets) - 1
        return F.filter(
            notices, lambda n, i: n["confirmed"] | (n.isNotNull() & (i == last_index))
        )

    def _chances(self, feature_ids: Column) -> Column:
        return _softmax(self.logits(feature_ids), self.sharpness, self.unknown_offset)

    def _notice(self, feature_ids: Column, min_similarity: float) -> Column:
        def build_notice(probabilities: Column) -> Column:
            family = _argmax(probabilities)
            similarity = template_similarity(feature_ids, family)
            fields = {
                "family": lit(FAMILIES)[family],
                "probability": array_max(probabilities),
                "likeness": similarity,
                "confirmed": similarity >= min_similarity,
            }
            return when(
                family > 0, struct(*(fields[name].alias(name) for name in fields))
            )

        return bind_once(self._chances(feature_ids), build_notice)


def train_licence_model(docs: DataFrame, max_paragraphs: int = 2_000) -> LicenceModel:
    """Train the classifier on known notices, using corpus prose for the `unknown` class.

    Up to `max_paragraphs` paragraphs are sampled from `docs` by hash, as negative examples and
    as context for the notices. A quarter of the examples is held out to calibrate the inverse
    softmax temperature (`sharpness`) and the logit offset for `unknown`.
    """
    with ScratchSpace() as scratch:
        prose = scratch.save(_sample_prose_features(docs, max_paragraphs), "prose")
        examples_df = scratch.save(_build_training_rows(prose), "licence_examples").rows
        is_holdout = col("variant") >= _VARIANTS - _CALIBRATION_VARIANTS
        return _calibrate_model(
            _fit_model(examples_df.filter(~is_holdout)), examples_df.filter(is_holdout)
        )


def _sample_prose_features(docs: DataFrame, max_paragraphs: int) -> DataFrame:
    """Extract features from one paragraph per sampled document, skipping template matches."""
    hashed_df = docs.select(
        text_or_empty().alias("text"), xxhash64(text_or_empty()).alias("lot")
    )
    paragraphs = split("text", "\n")
    paragraph = get(paragraphs, pmod("lot", size(paragraphs)).cast("int"))
    sample_df = bottom_k_sample(hashed_df, docs.count(), max_paragraphs).select(
        features(paragraph).alias("prose")
    )
    families = sequence(lit(1), lit(len(FAMILIES) - 1))
    matches_template = exists(
        families, lambda family: template_similarity(col("prose"), family) > 0.6
    )
    return sample_df.filter(~matches_template).withColumn(
        "number", monotonically_increasing_id()
    )


def _build_training_rows(prose: SizedFrame) -> DataFrame:
    """Augment the examples with feature dropout and prose context, and add prose as negatives."""
    records = [
        {"text": text, "label": FAMILIES.index(family)} for text, family in examples()
    ]
    seed = F.hash("pos", "variant")
    retained_features = F.filter(
        "found", lambda f: pmod(F.hash(seed, f), lit(100)) >= _FEATURE_DROPOUT_PERCENT
    )
    prose_id = when(col("variant") % 2 == 1, pmod(seed, lit(prose.size or 1)))
    variants_df = (
        prose.rows.sparkSession.range(1, numPartitions=1)
        .select(
            posexplode(_nested_literal(records, "struct<text: string, label: int>"))
        )
        .select("pos", "col.label", features(col("col.text")).alias("found"))
        .withColumn("variant", explode(sequence(lit(0), lit(_VARIANTS - 1))))
        .withColumn("number", prose_id)
        .join(broadcast_if_small(prose), "number", "left")
        .select(
            "label",
            "variant",
            coalesce(array_union(retained_features, "prose"), retained_features),
        )
    )
    negatives_df = prose.rows.select(lit(0), col("number") % _VARIANTS, "prose")
    return variants_df.union(negatives_df).toDF("label", "variant", "found")


def _fit_model(train_df: DataFrame) -> LicenceModel:
    vocabulary = list(map(str, range(len(_NGRAM_VOCABULARY))))
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "found", "features")
    vectors_df = vectorizer.transform(
        train_df.withColumn("found", col("found").cast("array<string>"))
    )
    params = {
        "family": "multinomial",
        "regParam": 1e-4,
        "standardization": False,
        "tol": 1e-3,
    }
    model = LogisticRegression(**params).fit(vectors_df.coalesce(1))
    weights = model.coefficientMatrix.toArray().T
    intercepts = model.interceptVector.toArray()
    return LicenceModel(weights.round(3).tolist(), intercepts.round(3).tolist())


def _calibrate_model(model: LicenceModel, holdout_df: DataFrame) -> LicenceModel:
    """Return the model calibrated by grid search for the lowest log loss on the holdout set."""
    grid = [
        {"sharpness": sharpness, "unknown_offset": offset}
        for sharpness, offset in product(
            (0.5, 0.75, 1.0, 1.5, 2.0), (-2.0, -1.0, 0.0, 1.0, 2.0)
        )
    ]
    probabilities = _softmax(col("logits"), col("sharpness"), col("unknown_offset"))
    best = (
        holdout_df.select("label", model.logits(col("found")).alias("logits"))
        .select(
            "*",
            inline(
                _nested_literal(
                    grid, "struct<sharpness: double, unknown_offset: double>"
                )
            ),
        )
        .groupBy(*grid[0])
        .agg(avg(-log(probabilities[col("label")])).alias("loss"))
        .orderBy("loss", *grid[0])
        .first()
    )
    return replace(
        model, sharpness=best["sharpness"], unknown_offset=best["unknown_offset"]
    )
