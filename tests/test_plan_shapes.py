"""Test physical plan properties that determine performance at scale."""

import re

import pytest

from editwake.operators.changes import filter_complete_edits
from editwake.operators.messages import decode, parse_changes
from editwake.plans.audits.topic import ingest_delay
from editwake.plans.estimates.sketches import approx_heavy_hitters
from editwake.plans.ingest.extracts import listed_changes
from editwake.plans.reports.activity import hourly_activity, review_sample
from editwake.plans.reports.pages import page_title_history, top_pages_daily
from editwake.sources.tables import read_table


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "table, step",
    [("topic_records", parse_changes), ("feed_responses", listed_changes)],
)
def test_parsing_uses_no_shuffle_or_python_udfs(spark, sample_dir, table, step):
    plan = get_executed_plan(step(read_table(spark, sample_dir, table)))
    assert not re.search("Exchange|Python|Arrow", plan)


def test_filters_on_decoded_fields_avoid_reparsing_and_read_only_value_column(
    spark, sample_dir
):
    decoded_df = decode(read_table(spark, sample_dir, "topic_records"))
    filtered_plan = get_executed_plan(filter_complete_edits(decoded_df))
    assert (
        filtered_plan.count("from_json")
        == get_executed_plan(decoded_df).count("from_json")
        > 0
    )
    assert "ReadSchema: struct<value:binary>" in filtered_plan


def test_reports_push_down_filters_and_prune_uid_column(spark, sample_dir):
    plan = get_executed_plan(hourly_activity(spark, sample_dir))
    assert "PushedFilters: [IsNotNull" in plan and "uid" not in plan


def test_heavy_hitters_read_two_columns_and_do_not_shuffle_by_value(spark, sample_dir):
    plan = get_executed_plan(approx_heavy_hitters(spark, sample_dir))
    assert "ReadSchema: struct<title:string,username:string>" in plan
    assert not re.search(r"hashpartitioning\([^)]*value", plan)


@pytest.mark.parametrize("job", [top_pages_daily, review_sample])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize("job", [ingest_delay, page_title_history])
def test_windows_over_unbounded_groups_use_blocks(spark, sample_dir, job):
    windows = re.findall(r"- Window .*", get_executed_plan(job(spark, sample_dir)))
    assert windows and all("block#" in window for window in windows)
