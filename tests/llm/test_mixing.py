"""Tests for resampling sources to match target mixture weights."""

from collections import Counter

import pytest

from editwake.definitions import load_sql_statement
from editwake.llm.mixing import mix_sources, plan_mix, weights_by_name, cyclic_weights
from editwake.llm.queries import source_mix
from tests.llm.support import documents, has_its_extras, run_sql, uses_python_udf
from tests.support.session import force_large_table_paths

ROUND_ROBIN_WEIGHTS = cyclic_weights([1, 2, 3])


def test_targets_match_iterative_redistribution_in_sql(spark, sample_dir):
    mix_df = source_mix(spark, sample_dir)
    expected = sorted(
        run_sql(sample_dir, load_sql_statement("editwake.llm", "source_targets"))
    )
    rows = sorted(mix_df.collect())
    assert [row[:4] for row in rows] == [pytest.approx(row) for row in expected]
    assert all(row.taken == row.size * row.copies <= 3 * row.size for row in rows)
    assert not uses_python_udf(mix_df)


def test_caps_cascade_and_skewed_source_approximates_target(spark):
    sizes = {"Z": 3_000, "a": 10, "b": 500, None: 490}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs = documents(
        spark, ((n, f"word{n}", source) for n, source in enumerate(sources))
    )
    with force_large_table_paths(spark):
        rows = plan_mix(docs, ROUND_ROBIN_WEIGHTS).collect()
    assert {row.source: row.target for row in rows} == {
        "Z": 1235,
        "a": 30,
        "b": 1500,
        None: 1235,
    }
    sampled_counts = Counter(row.source for row in rows for _ in range(row.copies))
    assert sampled_counts == pytest.approx(
        {"Z": 1235, "a": 30, "b": 1500, None: 1235}, rel=0.06
    )
    assert {row.copies for row in rows if row.source is None} == {2, 3}
    mixed_df = mix_sources(docs.repartition(5), ROUND_ROBIN_WEIGHTS)
    assert mixed_df.columns == docs.columns
    copies_by_doc = Counter(row.doc_id for row in mixed_df.collect())
    assert all(copies_by_doc[row.doc_id] == row.copies for row in rows)


def test_small_sources_with_skewed_document_lengths_approximate_targets(spark):
    lengths = [1_000 if n % 10 == 0 else 20 + n for n in range(40)]
    sources = [f"source {n}" for n in range(9)]
    rows = [("word " * length, source) for source in sources for length in lengths]
    docs = documents(spark, ((n, *row) for n, row in enumerate(rows)))

    def get_max_relative_error(**options) -> float:
        target_ratios = Counter()
        for row in plan_mix(docs, ROUND_ROBIN_WEIGHTS, **options).collect():
            assert abs(row.copies - row.target / row.source_size) < 1
            target_ratios[row.source] += row.size * row.copies / row.target
        return max(abs(ratio - 1) for ratio in target_ratios.values())

    assert get_max_relative_error() < 0.1 < get_max_relative_error(draws=1)
    with pytest.raises(ValueError, match="draws"):
        plan_mix(docs, ROUND_ROBIN_WEIGHTS, draws=0)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "empty"),
        (2, " \t\x0b", "empty"),
        (None, "one word two", "kept"),
        *[(3, "a b", "kept")] * 2,
        (4, "x " * 200_000, "unweighted"),
    ]
    result = plan_mix(
        documents(spark, rows), weights_by_name({"kept": 1, "empty": 5})
    ).collect()
    assert all(map(has_its_extras, result))
    assert Counter(
        (row.doc_id, row.size, row.target, row.copies) for row in result
    ) == {
        (1, 0, 0.0, 0): 1,
        (2, 0, 0.0, 0): 1,
        (None, 2, 18.0, 3): 1,
        (3, 2, 18.0, 3): 2,
        (4, 200_000, 0.0, 0): 1,
    }


def test_empty_table(spark):
    assert mix_sources(documents(spark, []), ROUND_ROBIN_WEIGHTS).collect() == []
