"""Tests for scaled sketches, validated against exact shingle sets."""

import pytest
from pyspark.sql.functions import array, col, lit

from editwake.llm import fingerprints
from editwake.llm.fingerprints import (
    estimate_containment,
    fingerprint_documents,
    estimate_jaccard,
    sketch,
)
from editwake.llm.words import shingle_hashes
from tests.llm.support import documents, has_its_extras, prose
from tests.support.compare import sorted_column_values


def compare_fingerprints(spark, text_a: str | None, text_b: str | None):
    texts = spark.createDataFrame([(text_a, text_b)], "a string, b string")
    sketches = texts.withColumns({f"of_{name}": sketch(col(name)) for name in "ab"})
    a = col("of_a")
    b = col("of_b")
    pair = (col("a"), col("b"))
    scores = (
        estimate_containment(a, b, pair),
        estimate_containment(b, a, pair[::-1]),
        estimate_jaccard(a, b, pair),
    )
    return tuple(sketches.select(*scores).first())


def test_sketch_keeps_all_hashes_below_threshold_for_edge_case_rows(spark):
    texts = [prose(1, 60_000), prose(2, 300).upper(), "a b", "", None]
    rows = [*enumerate(texts), (None, texts[1]), (None, texts[1])]
    result = fingerprint_documents(documents(spark, rows)).collect()
    assert len(result) == len(rows) and all(map(has_its_extras, result))
    for row in result:
        words = (row.text or "").lower().split()
        shingles = {
            ", ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        } - {""}
        hashes = {shingle_hashes(shingle, 5).item() for shingle in shingles}
        assert len(hashes) == len(shingles)
        assert row.sketch == sorted(value for value in hashes if value < 2**60)
        assert len(row.sketch) == pytest.approx(
            len(shingles) / 8, abs=len(shingles) ** 0.5
        )


def test_containment_detects_excerpt_in_100x_longer_text(spark):
    excerpt = prose(1, 300)
    a_in_b, b_in_a, jaccard = compare_fingerprints(
        spark, excerpt, f"{prose(2, 15_000)} {excerpt} {prose(3, 15_000)}"
    )
    assert a_in_b == 1 and b_in_a == jaccard == pytest.approx(0.01, abs=0.005)


def test_similarity_of_half_overlapping_null_and_empty_texts(spark):
    text_a, text_b = (f"{prose(0, 4_000)} {prose(n, 4_000)}" for n in (1, 2))
    assert compare_fingerprints(spark, text_a, text_b) == pytest.approx(
        (1 / 2, 1 / 2, 1 / 3), abs=0.05
    )
    assert compare_fingerprints(spark, None, "") == (1, 1, 1)
    assert compare_fingerprints(spark, None, text_a) == (0, 0, 0)


def test_empty_sketches_fall_back_to_exact_comparison(spark):
    candidates = (prose(n, 6) for n in range(100))
    text_a, text_b, *_ = (
        text for text in candidates if shingle_hashes(text, 5).min() >= 2**60
    )
    assert (
        compare_fingerprints(spark, text_a, text_b)
        == compare_fingerprints(spark, "?", "!")
        == (0, 0, 0)
    )
    assert compare_fingerprints(spark, text_a, text_a.upper()) == (1, 1, 1)
    assert compare_fingerprints(spark, text_a, text_a.rsplit(" ", 1)[0]) == (
        1 / 2,
        1,
        1 / 2,
    )
    for excerpt in (text_a, "a b"):
        assert (
            compare_fingerprints(
                spark, excerpt, f"{prose(200, 500)} {excerpt} {prose(201, 500)}"
            )[0]
            == 1
        )


def test_similarity_is_null_for_empty_sketches_without_texts(spark):
    empty = array().cast("array<long>")
    scores = spark.range(1).select(
        estimate_containment(empty, empty), estimate_jaccard(empty, empty)
    )
    assert tuple(scores.first()) == (None, None)


def test_merging_sketches_returns_union_of_hashes(spark):
    docs = documents(spark, [(n, prose(n % 2, 200), "one source") for n in range(3)])
    sketches = fingerprint_documents(docs)
    sketch_a, sketch_b, _ = (row.sketch for row in sketches.orderBy("doc_id").collect())
    union = sorted({*sketch_a, *sketch_b})
    assert (
        sketches.select(fingerprints.merged(lit(sketch_a), lit(sketch_b))).first()[0]
        == union
    )
    assert (
        sorted_column_values(
            fingerprints.merge_sketches_by_group(sketches, ["source"]), "hash"
        )
        == union
    )


def test_empty_table(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
