"""Unit tests and held-out evaluation for the quality and toxicity classifiers."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from editwake.llm.quality import (
    dual_coordinate_descent,
    log_count_ratios,
    train_quality_model,
)
from editwake.llm.queries import quality_scores, toxicity_scores
from editwake.llm.segments import ExtremeValues, find_maximal_segments
from editwake.llm.supervision import bounded_sample, get_labelled_texts
from editwake.llm.toxicity import train_toxicity_model
from tests.llm.support import documents, has_its_extras, prose, run_sql
from tests.support.compare import area_under_roc
from tests.support.session import force_large_table_paths

# Nonsense words used as placeholders for insults in these tests.
INSULTS = "zork grue wumpus"


def make_labelled_examples(spark, texts: list[str | None], labels: list[int | None]):
    labels_df = spark.createDataFrame(list(enumerate(labels)), "doc_id long, mark int")
    return get_labelled_texts(documents(spark, enumerate(texts)), labels_df, "mark")


def best_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the shortest highest-scoring segment by brute force, then recurse on both sides of it."""
    spans = combinations(range(len(scores) + 1), 2)
    candidates = [
        (sum(scores[start:end]), start - end, start, end) for start, end in spans
    ]
    score, _, start, end = max(candidates, default=(0,) * 4)
    if score <= 0:
        return []
    left = best_segments(scores[:start], offset)
    right = best_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end, score), *right]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(-5, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores)) == best_segments(scores)


def test_segment_surprisal_is_calibrated_on_random_scores():
    rng = np.random.default_rng(0)
    trials = [find_maximal_segments(rng.normal(-1, 1, 200)) for _ in range(2_000)]
    scores = np.array(
        [segment.score for segments in trials[:1_000] for segment in segments]
    )
    null_model = ExtremeValues.fit(scores, 200 * 1_000, tail=500)
    surprisals = [
        null_model.surprise(s.score, 200)
        for segments in trials[1_000:]
        for s in segments
    ]
    assert null_model.decay == pytest.approx(2, rel=0.2)
    assert sum(surprisal > np.log(20) for surprisal in surprisals) == pytest.approx(
        50, abs=20
    )


def test_coordinate_descent_maximizes_margin():
    indices = [np.array([0])] * 4
    values = [np.array([x]) for x in (2.0, 5.0, -2.0, -9.0)]
    weights, bias = dual_coordinate_descent(
        indices, values, np.array([1, 1, -1, -1]), cost=100
    )
    assert (weights[0], bias) == pytest.approx((0.5, 0), abs=0.06)


def test_log_count_ratios_skip_rare_features():
    ratios = log_count_ratios(np.array([[3.0, 0, 1], [1, 5, 0]]))
    assert ratios == pytest.approx(
        [np.log((2 / 8) / (4 / 5)), np.log((6 / 8) / (1 / 5)), 0]
    )


def test_excludes_null_invalid_and_conflicting_labels(spark):
    labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (4, 0),
        (99, 1),
    ]
    docs = documents(
        spark, [(0, "a"), (1, "b"), (2, "c"), (3, "d"), (4, None), (None, "e")]
    )
    examples = get_labelled_texts(
        docs, spark.createDataFrame(labels, "doc_id long, mark int"), "mark"
    )
    assert sorted(examples.collect()) == [(0, "a", 1), (4, "", 0)]


def test_bounded_sample_respects_row_and_character_limits(spark):
    examples = make_labelled_examples(
        spark, [f"{n:010}" for n in range(300)] + ["x" * 999], [1] * 301
    )
    assert bounded_sample(examples, most_rows=20, most_chars=10_000).count() == 20
    assert bounded_sample(examples, most_rows=400, most_chars=55).count() == 5


def test_quality_model_handles_edge_case_rows(spark):
    # Corrupt every second text to create low-quality examples.
    texts = [prose(n, 40).replace(" ", " ## " if n % 2 else " ") for n in range(60)] + [
        None
    ]
    with force_large_table_paths(spark):
        model = train_quality_model(
            make_labelled_examples(spark, texts, [1, 0] * 30 + [None])
        )
    rows = [
        (1, prose(99, 50_000)),
        (2, prose(98, 30).replace(" ", " ## ")),
        (3, None),
        (4, ""),
    ]
    docs = documents(spark, [(None, ""), *rows, rows[-1]])
    scored = model.score(docs).orderBy("doc_id").collect()
    null_id, good, bad, *empty = (row.score for row in scored)
    assert 0 <= bad < 0.5 < good <= 1 and empty == [null_id] * 3 and 0 <= null_id <= 1
    assert all(map(has_its_extras, scored))


def test_detects_toxic_passages_at_any_position_despite_near_duplicate_examples(spark):
    texts = [
        f"{prose(n, 60)} {INSULTS * (n % 4 == 0)} {prose(-n, 9)}" for n in range(1, 161)
    ]
    duplicated_text = prose(500, 200)
    texts += [f"{duplicated_text} {INSULTS} {n}" for n in range(80)]
    with force_large_table_paths(spark):
        model = train_toxicity_model(
            make_labelled_examples(spark, texts, [0, 0, 0, 1] * 40 + [1] * 80)
        )
    long_text = f"{INSULTS.upper()}, {prose(999, 50_000)} {INSULTS}"
    docs = documents(
        spark, [(None, long_text), (1, duplicated_text), (2, None), (3, ""), (3, "")]
    )
    toxic_row, *clean_rows = scored = model.score(docs).orderBy("doc_id").collect()
    assert [long_text[start:end] for start, end, _ in toxic_row.passages] == [
        INSULTS.upper(),
        INSULTS,
    ]
    assert toxic_row.score > 0.9 and all(
        row.score < 0.1 and not row.passages for row in clean_rows
    )
    assert all(map(has_its_extras, scored))
    clean_df = model.keep_clean(docs, 0.3)
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 3, 3]


def test_learns_stem_from_three_examples_with_distinct_word_forms(spark):
    # Synthetic inflections of a nonsense word.
    word_forms = [
        " ".join(f"wumpus{suffix}" for suffix in prose(n, 5).split())
        for n in range(900, 904)
    ]
    texts = [prose(n, 60) for n in range(60)]
    texts += [f"{prose(70 + n, 60)} {word_forms[n]}" for n in range(3)]
    model = train_toxicity_model(
        make_labelled_examples(spark, texts, [0] * 60 + [1] * 3)
    )
    docs = documents(
        spark, [(1, f"{prose(80, 60)} {word_forms[3]}"), (2, prose(81, 65))]
    )
    assert [row.doc_id for row in model.keep_clean(docs, 0.3).collect()] == [2]


@pytest.mark.parametrize("train", [train_quality_model, train_toxicity_model])
def test_handles_empty_and_single_class_training_sets(spark, train):
    docs = documents(spark, [(1, "some text")])
    model = train(make_labelled_examples(spark, [], []))
    assert (
        model.score(docs).first().score == 0.5
        and model.score(docs.limit(0)).collect() == []
    )
    assert (
        train(make_labelled_examples(spark, ["a b", "c d"], [0, 0]))
        .score(docs)
        .first()
        .score
        < 0.5
    )


@pytest.mark.parametrize(
    ("query", "label", "least_accuracy", "least_area"),
    [(quality_scores, "quality", 0.98, 0.99), (toxicity_scores, "toxic", 0.93, 0.8)],
)
def test_held_out_accuracy_and_auc(
    spark, sample_dir, query, label, least_accuracy, least_area
):
    true_labels = dict(run_sql(sample_dir, f"SELECT doc_id, {label} FROM labels"))
    rows = query(spark, sample_dir).collect()
    held_out = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert [(len(rows),)] == run_sql(sample_dir, "SELECT count(*) FROM documents")
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out])
        >= least_accuracy
    )
    assert (
        area_under_roc([(true_labels[row.doc_id] == 1, row.score) for row in held_out])
        >= least_area
    )
