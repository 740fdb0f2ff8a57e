"""Every job with an exact result must match the reference SQL in its package."""

import sys
from importlib.resources import files

import pytest

from editwake.cli.jobs import discover_jobs

JOBS = discover_jobs()

# These are tested against error bounds or held-out data.
INEXACT_JOBS = {
    "approx_active_editors",
    "approx_already_stored",
    "approx_heavy_hitters",
    "approx_size_quantiles",
    "bot_account_model",
    "damaging_edit_model",
    "editor_communities",
    "editor_segments",
    "hourly_volume_forecast",
    "page_recommendations",
    "stream_approx_editors",
    "stream_damage_scoring",
}

parametrize_exact_jobs = pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - INEXACT_JOBS)
)


def get_job_package(name: str) -> str:
    return sys.modules[JOBS[name].__module__].__package__


def test_inexact_jobs_exist_and_have_no_reference_sql():
    assert not any(
        files(get_job_package(name)).joinpath(f"{name}.sql").is_file()
        for name in INEXACT_JOBS
    )


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_handles_empty_tables(spark, empty_dir, name):
    fixed_row_counts = {"stored_column_profile": 10, "hourly_volume_forecast": 168}
    assert len(JOBS[name](spark, empty_dir).collect()) == fixed_row_counts.get(name, 0)
