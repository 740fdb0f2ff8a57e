"""Evaluate models on held-out data and check for data leakage."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, md5

from editwake.models import bots, damage, forecast, recommendations, segments
from editwake.operators.labels import verdicts
from editwake.plans.network.editors import communities, editor_communities
from editwake.schemas import REVISION_LABEL_SCHEMA
from editwake.sources.tables import read_table
from tests.support.compare import (
    area_under_roc,
    query_with_views,
    sorted_column_values,
    collect_tuples,
)
from tests.support.rows import NOON, after, change, message, make_stored_df
from tests.support.session import force_large_table_paths

CUTOFF_TIME = datetime(2024, 9, 23)

MAJORITY_LABELS_SQL = """
    SELECT revisionId, avg(damaging::INT) > 0.5 AS damaging
    FROM (SELECT DISTINCT * FROM revision_labels)
    GROUP BY revisionId HAVING avg(damaging::INT) <> 0.5"""

# Expected output of each scoring job, excluding the score column.
LATER_EDITS_SQL = f"""
    SELECT DISTINCT pageId, revisionId, damaging
    FROM table_edits LEFT JOIN ({MAJORITY_LABELS_SQL}) USING (revisionId)
    WHERE change_type = 'edit' AND "timestamp" >= '{CUTOFF_TIME}' ORDER BY ALL"""
STREAMED_EDITS_SQL = """
    SELECT topic, "partition", "offset", revisionId, "timestamp" >= '2024-09-30'
    FROM decoded_records NATURAL JOIN topic_changes WHERE change_type = 'edit' ORDER BY ALL"""
ACCOUNTS_SQL = """
    SELECT username, count(*), is_bot, md5(username) < '4'
    FROM table_edits LEFT JOIN account_labels USING (username)
    GROUP BY ALL HAVING count(*) >= 5 ORDER BY ALL"""


def read_reported_auc(output_dir) -> float:
    (report_path,) = (output_dir / "quality").glob("*.json")
    return json.loads(report_path.read_text())["area_under_roc"]


def test_damage_model_meets_auc_threshold_without_label_leakage(
    spark, sample_dir, tmp_path
):
    stored_df = read_table(spark, sample_dir, "stored_changes")
    labels_df = read_table(spark, sample_dir, "revision_labels")
    rows = sorted(
        collect_tuples(
            damage.score_later_edits(stored_df, labels_df, CUTOFF_TIME, str(tmp_path))
        )
    )
    assert [row[:3] for row in rows] == query_with_views(sample_dir, LATER_EDITS_SQL)
    auc = area_under_roc([row[2:] for row in rows])
    assert auc >= 0.75 and read_reported_auc(tmp_path) == pytest.approx(auc, abs=0.01)

    train_labels_df = labels_df.filter(
        ~col("revisionId").isin([row[1] for row in rows])
    )
    rescored_df = damage.score_later_edits(
        stored_df, train_labels_df, CUTOFF_TIME, str(tmp_path / "blind")
    )
    assert [row[3] for row in sorted(collect_tuples(rescored_df))] == pytest.approx(
        [row[3] for row in rows]
    )


def test_streaming_damage_scores_meet_auc_threshold_on_unseen_edits(spark, sample_dir):
    rows = sorted(collect_tuples(damage.stream_damage_scoring(spark, sample_dir)))
    assert [row[:5] for row in rows] == query_with_views(sample_dir, STREAMED_EDITS_SQL)
    labels = dict(query_with_views(sample_dir, MAJORITY_LABELS_SQL))
    unseen_scores = {
        (revision, score) for *_, revision, is_unseen, score in rows if is_unseen
    }
    assert (
        area_under_roc(
            [(labels.get(revision), score) for revision, score in unseen_scores]
        )
        >= 0.75
    )


def test_bot_model_meets_auc_threshold_without_label_leakage(
    spark, sample_dir, tmp_path
):
    stored_df = read_table(spark, sample_dir, "stored_changes")
    labels_df = read_table(spark, sample_dir, "account_labels")
    rows = sorted(
        collect_tuples(bots.score_accounts(stored_df, labels_df, str(tmp_path)))
    )
    assert [row[:4] for row in rows] == query_with_views(sample_dir, ACCOUNTS_SQL)
    auc = area_under_roc(
        [(is_bot, score) for _, _, is_bot, held_out, score in rows if held_out]
    )
    assert auc >= 0.85 and read_reported_auc(tmp_path) == pytest.approx(auc, abs=0.01)

    rescored_df = bots.score_accounts(
        stored_df, labels_df.filter(md5("username") >= "4"), f"{tmp_path}/blind"
    )
    assert [row[4] for row in sorted(collect_tuples(rescored_df))] == pytest.approx(
        [row[4] for row in rows]
    )


@pytest.mark.parametrize(
    "job, statement",
    [
        (damage.damaging_edit_model, LATER_EDITS_SQL),
        (damage.stream_damage_scoring, STREAMED_EDITS_SQL),
        (bots.bot_account_model, ACCOUNTS_SQL),
    ],
    ids=["stored edits", "streamed edits", "accounts"],
)
def test_all_edge_case_rows_are_scored(spark, awkward_dir, job, statement):
    with force_large_table_paths(spark):
        rows = sorted(collect_tuples(job(spark, awkward_dir)))
    assert rows and [row[:-1] for row in rows] == query_with_views(
        awkward_dir, statement
    )
    assert all(0 <= row[-1] <= 1 for row in rows)


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    rows = sorted(collect_tuples(segments.editor_segments(spark, sample_dir)))
    activity_sql = """
        SELECT username, count(*), count(DISTINCT pageId), count(DISTINCT "timestamp"::DATE),
               sum(abs(newsize - oldsize))::BIGINT
        FROM table_edits GROUP BY ALL ORDER BY ALL"""
    assert [row[:5] for row in rows] == query_with_views(sample_dir, activity_sql)
    log_features = np.log1p([row[1:5] for row in rows])
    assignments = np.array([row[5] for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [points[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.97
    assert ((points - centroids[assignments]) ** 2).sum() <= 0.25 * (points**2).sum()
    assert np.all(np.diff(centroids.sum(axis=1)) > 0)


@pytest.mark.parametrize("sizes, used", [([1, 1], [0, 0]), ([1, 1, 900], [0, 0, 1])])
def test_segmentation_with_fewer_points_than_clusters(spark, sizes, used):
    edits = [
        change(username=f"u{i}", newsize=100 + size) for i, size in enumerate(sizes)
    ]
    assert (
        sorted_column_values(
            segments.segment_editors(make_stored_df(spark, edits)), "segment"
        )
        == used
    )


def test_forecast_outperforms_mean_and_seasonal_naive_baselines(spark, sample_dir):
    hourly_sql = """SELECT date_trunc('hour', "timestamp"), count(*) FROM table_changes GROUP BY ALL"""
    counts = Counter(dict(query_with_views(sample_dir, hourly_sql)))
    forecast_hours = [CUTOFF_TIME + timedelta(hours=step) for step in range(168)]
    forecast_df, errors = forecast.forecast_week(
        read_table(spark, sample_dir, "stored_changes"), CUTOFF_TIME
    )
    rows = sorted(collect_tuples(forecast_df))
    assert [row[:2] for row in rows] == [
        (hour, counts[hour]) for hour in forecast_hours
    ]
    training_hours = (CUTOFF_TIME - min(counts)) / timedelta(hours=1)
    mean = sum(n for hour, n in counts.items() if hour < CUTOFF_TIME) / training_hours
    predictions = [
        (prediction, mean, counts[hour - timedelta(days=7)])
        for hour, _, prediction in rows
    ]
    actual = np.array([[counts[hour]] for hour in forecast_hours])
    assert list(errors) == pytest.approx(
        np.abs(np.array(predictions) - actual).mean(axis=0)
    )
    assert errors.model < min(errors.training_mean, errors.week_before)


def test_forecast_ignores_outages_spikes_and_future_data(spark):
    def get_edit_count(hours_before: int) -> int:
        return {-5: 70, 30: 0, 100: 400}.get(hours_before, 2)

    edits = [
        change(pageId=page, timestamp=after(hours=-hours_before))
        for hours_before in range(-5, 3 * 168 + 1)
        for page in range(get_edit_count(hours_before))
    ]
    forecast_df, _ = forecast.forecast_week(make_stored_df(spark, edits), NOON)
    assert sorted_column_values(forecast_df, "forecast") == pytest.approx(
        [2.0] * 168, abs=0.1
    )


def pages_by_editor(data_dir: str, condition: str = "true") -> dict[str, set[int]]:
    query = (
        f"SELECT username, list(pageId) FROM table_edits WHERE {condition} GROUP BY ALL"
    )
    return {name: set(pages) for name, pages in query_with_views(data_dir, query)}


def get_validated_suggestions(spark, data_dir: str) -> dict[str, list[int]]:
    """Return recommendations, asserting each eligible editor gets as many new pages as possible, up to 10."""
    train_pages = pages_by_editor(data_dir, f"timestamp < '{CUTOFF_TIME}'")
    all_pages = set().union(*train_pages.values())
    recommended = defaultdict(list)
    for name, rank, page in sorted(
        collect_tuples(recommendations.page_recommendations(spark, data_dir))
    ):
        recommended[name].append(page)
        assert (
            rank == len(set(recommended[name]))
            and page in all_pages
            and page not in train_pages[name]
        )
    assert {name: len(pages) for name, pages in recommended.items()} == {
        name: min(10, len(all_pages - pages))
        for name, pages in train_pages.items()
        if len(pages) >= 3
    }
    return recommended


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    recommended = get_validated_suggestions(spark, sample_dir)
    train_pages = pages_by_editor(sample_dir, f"timestamp < '{CUTOFF_TIME}'")
    held_out_pages = pages_by_editor(sample_dir, f"timestamp >= '{CUTOFF_TIME}'")
    editor_counts = Counter(page for pages in train_pages.values() for page in pages)
    ranked_pages = sorted(editor_counts, key=lambda page: (-editor_counts[page], page))
    baseline = {
        name: [page for page in ranked_pages if page not in train_pages[name]][:10]
        for name in recommended
    }

    def count_hits(predictions) -> int:
        return sum(
            not held_out_pages.get(name, set()).isdisjoint(pages)
            for name, pages in predictions.items()
        )

    assert count_hits(recommended) > count_hits(baseline)


def test_recommendations_handle_edge_cases_on_large_table_paths(spark, awkward_dir):
    with force_large_table_paths(spark):
        assert get_validated_suggestions(spark, awkward_dir)


def test_detects_planted_communities_despite_shared_page(spark):
    rng = random.Random(4)
    edits = [
        change(username=f"{community_id}-{member}", pageId=page)
        for community_id in range(1, 5)
        for member in range(10)
        for page in [
            0,
            *rng.sample(range(100 * community_id, 100 * community_id + 12), k=7),
        ]
    ]
    rows = collect_tuples(communities(make_stored_df(spark, edits)))
    assert len(rows) == 40
    assert all(name[0] == community[0] and size == 10 for name, community, size in rows)


def test_communities_have_high_modularity(spark, sample_dir):
    community_by_editor = dict(
        collect_tuples(
            editor_communities(spark, sample_dir).select("username", "community")
        )
    )
    editor_pages = pages_by_editor(sample_dir)
    assert community_by_editor.keys() == editor_pages.keys()
    label_counts_by_page = defaultdict(Counter)
    for name, pages in editor_pages.items():
        for page in pages:
            label_counts_by_page[page][community_by_editor[name]] += 1
    edge_counts = sum(label_counts_by_page.values(), Counter())
    modularity = sum(
        max(
            n - counts.total() * edge_counts[label] / edge_counts.total()
            for label, n in counts.items()
        )
        for counts in label_counts_by_page.values()
    )
    assert modularity / edge_counts.total() >= 0.5
