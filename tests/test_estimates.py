"""Test that approximate results stay within their error bounds."""

from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest

from editwake.plans.estimates import sketches
from editwake.sources.tables import read_table, table_path
from editwake.streaming.dashboards import stream_approx_editors
from tests.support.compare import query_with_views, collect_tuples
from tests.support.session import force_large_table_paths


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimates, exact_rows):
    for (key, *counts), (exact_key, *exact_counts) in zip(
        sorted(estimates), exact_rows, strict=True
    ):
        assert key == exact_key and counts == pytest.approx(
            exact_counts, rel=0.03, abs=1
        )


def test_approx_active_editors_within_tolerance(spark, data_dir):
    exact_sql = """
        WITH edits AS (SELECT *, "timestamp"::DATE AS made FROM table_edits)
        SELECT day, count(DISTINCT username) FILTER (made = day),
               count(DISTINCT pageId) FILTER (made = day),
               count(DISTINCT username), count(DISTINCT pageId)
        FROM (SELECT DISTINCT made AS day FROM edits) JOIN edits ON day - made BETWEEN 0 AND 6
        GROUP BY day ORDER BY day"""
    estimates = collect_tuples(sketches.approx_active_editors(spark, data_dir))
    assert_close_counts(estimates, query_with_views(data_dir, exact_sql))


def test_stream_approx_editors_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT date_trunc('hour', "timestamp"), count(DISTINCT username),
               count(DISTINCT nullif(pageId, 0))
        FROM topic_changes GROUP BY ALL ORDER BY ALL"""
    assert_close_counts(
        collect_tuples(stream_approx_editors(spark, data_dir)),
        query_with_views(data_dir, exact_sql),
    )


def test_approx_size_quantiles_within_rank_error(spark, data_dir):
    exact_sql = """
        SELECT "timestamp"::DATE, change_type, list_sort(list(newsize - oldsize))
        FROM table_edits GROUP BY ALL"""
    groups = {
        (day, change_type): deltas
        for day, change_type, deltas in query_with_views(data_dir, exact_sql)
    }
    rows = collect_tuples(sketches.approx_size_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in rows) == [
        (*group, percentile)
        for group in sorted(groups)
        for percentile in (1, 25, 50, 75, 99)
    ]
    for day, change_type, percentile, edit_count, delta in rows:
        deltas = groups[day, change_type]
        ranks = range(bisect_left(deltas, delta) + 1, bisect_right(deltas, delta) + 1)
        assert edit_count == len(deltas)
        assert any(
            abs(rank - percentile * edit_count / 100) <= 1 + 0.001 * edit_count
            for rank in ranks
        )


@pytest.mark.parametrize("field", ["username", "title"])
def test_approx_heavy_hitters_within_tolerance(spark, data_dir, field):
    exact_sql = f"SELECT {field}, count(*) FROM stored_changes WHERE {field} IS NOT NULL GROUP BY ALL"
    counts = dict(query_with_views(data_dir, exact_sql))
    total = sum(counts.values())
    heavy_hitters = collect_tuples(sketches.approx_heavy_hitters(spark, data_dir))
    rows = [row for row in heavy_hitters if row[0] == field]
    assert {value for value, n in counts.items() if n >= 0.002 * total} <= {
        row[1] for row in rows
    }
    for _, value, estimate, reported_total in rows:
        assert reported_total == total and counts[value] >= 0.001 * total
        assert abs(estimate - counts[value]) <= 0.0005 * total


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = "if(id % 500 = 0, 'heavy', if(id % 1001 = 1, 'light', string(id)))"
    df = spark.range(500_000).selectExpr(f"{title_expr} AS title")
    ((_, value, estimate, total),) = collect_tuples(
        sketches.heavy_hitters(df, ["title"])
    )
    assert (value, total) == ("heavy", 500_000) and abs(estimate - 1_000) <= 250


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    exact_sql = """
        SELECT topic, "partition", "offset", held IS NOT NULL
        FROM decoded_records NATURAL JOIN topic_changes
        NATURAL LEFT JOIN (SELECT *, true AS held FROM table_changes)"""
    expected = {
        tuple(record_key): is_stored
        for *record_key, is_stored in query_with_views(data_dir, exact_sql)
    }
    with force_large_table_paths(spark):
        rows = collect_tuples(sketches.approx_already_stored(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(row[3] for row in rows if expected[row[:3]])
    false_positive_flags = [row[3] for row in rows if not expected[row[:3]]]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags)


def test_bloom_filter_is_much_smaller_than_source_table(spark, sample_dir, tmp_path):
    sketches.write_bloom_filter(
        read_table(spark, sample_dir, "stored_changes"), f"{tmp_path}/bloom"
    )
    filter_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert (
        filter_bytes
        < Path(table_path(sample_dir, "stored_changes")).stat().st_size / 10
    )
