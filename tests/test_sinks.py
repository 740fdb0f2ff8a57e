"""Tests for table sinks and intermediate storage."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, raise_error

from editwake.functions.times import HOUR
from editwake.schemas import LONG, STORED_CHANGE_SCHEMA, STRING, struct
from editwake.sinks.batch_tables import SEED_BATCH_ID, AppendTable, UpsertTable
from editwake.sinks.day_table import DayTable, collect_day_partitions
from editwake.sinks.hour_table import HourTable, expand_hour_partitions
from editwake.workspace import (
    cleanup_saved_tables,
    new_folder,
    releasing_saved,
    save,
    shared_folder,
)
from tests.support.compare import sorted_column_values, collect_tuples
from tests.support.rows import after, change, make_stored_df, make_df_from_tuples

NAME_SIZE_SCHEMA = struct(name=STRING, size=LONG)


def pairs(spark, **sizes):
    return make_df_from_tuples(spark, sizes.items(), "name STRING, size LONG")


def test_day_table_reads_only_requested_partitions(spark, tmp_path):
    table = DayTable(spark, str(tmp_path), STORED_CHANGE_SCHEMA)
    assert table.read().isEmpty()
    df = make_stored_df(
        spark, [change(timestamp=t) for t in (after(), after(hours=12), None)]
    )
    assert table.append(df) == table.days() == collect_day_partitions(df)
    days = sorted_column_values(table.read(with_day=True), "event_day")
    assert days == [None, date(2024, 9, 25), date(2024, 9, 26)]
    pruned_df = table.read({"2024-09-26", "2024-09-27"})
    assert (
        sorted_column_values(pruned_df, "uid") == ["uid-1"]
        and len(pruned_df.inputFiles()) == 1
    )
    assert sorted_column_values(
        table.read(collect_day_partitions(df.filter("timestamp IS NULL"))), "uid"
    ) == ["uid-2"]


def test_full_replace_clears_stale_partitions_and_preserves_unrelated_files(
    spark, tmp_path
):
    table = DayTable(spark, str(tmp_path), STORED_CHANGE_SCHEMA)
    table.append(
        make_stored_df(
            spark, [change(timestamp=t) for t in (after(), after(days=1), None)]
        )
    )
    (tmp_path / "notes.txt").write_text("keep")
    table.replace(make_stored_df(spark, [change(uid="new")]))
    assert sorted_column_values(table.read(), "uid") == ["new"]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_replaced_partitions_are_retained_in_hidden_directory(spark, tmp_path):
    table = DayTable(spark, str(tmp_path), STORED_CHANGE_SCHEMA)
    table.append(make_stored_df(spark, [change(uid="old")]))
    table.replace(table.read().withColumn("uid", lit("new")))
    assert sorted_column_values(spark.read.parquet(str(tmp_path)), "uid") == ["new"]
    (backup_dir,) = tmp_path.glob("_replaced_*/event_day=*")
    assert sorted_column_values(spark.read.parquet(str(backup_dir)), "uid") == ["old"]


def test_failed_replace_leaves_partitions_unchanged(spark, tmp_path):
    table = DayTable(spark, str(tmp_path), STORED_CHANGE_SCHEMA)
    table.append(make_stored_df(spark, [change(uid="old")]))
    with pytest.raises(Exception, match="unreadable"):
        table.replace(table.read().withColumn("uid", raise_error("unreadable")))
    assert sorted_column_values(table.read(), "uid") == ["old"]


def test_hour_table_reads_only_partitions_in_range(spark, tmp_path):
    table = HourTable(spark, str(tmp_path), STORED_CHANGE_SCHEMA)
    assert table.read().isEmpty()
    hours = table.append(
        make_stored_df(spark, [change(timestamp=after(hours=n)) for n in range(6)])
    )
    pruned_df = table.read(
        expand_hour_partitions([min(hours) + 2], back=HOUR, ahead=HOUR + 1)
    )
    assert sorted_column_values(pruned_df, "uid") == [
        "uid-1",
        "uid-2",
        "uid-3",
        "uid-4",
    ]
    assert len(pruned_df.inputFiles()) == 4 and table.read().count() == 6


def test_append_table_ignores_replayed_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), NAME_SIZE_SCHEMA)
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.append(pairs(spark, a=batch_id), batch_id)
    assert sorted_column_values(table.read_batch(0), "size") == [0]
    assert sorted_column_values(AppendTable(spark, str(tmp_path)).read(), "size") == [
        0,
        1,
    ]


def test_upsert_table_keeps_latest_version_across_merges(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["name"], NAME_SIZE_SCHEMA, merge_every=2)
    seed = {"a": 0, "c": 0, "d": 0}
    batches = [
        {"a": 1, "b": 1, "c": 1},
        {"a": None, "b": -1},
        {"c": -1},
        {"b": 4},
        {"e": 5},
    ]
    for batch_id, sizes in enumerate([seed, *batches], start=SEED_BATCH_ID):
        for _ in range(2):
            table.upsert(
                pairs(spark, **sizes), batch_id, removed=col("size").eqNullSafe(-1)
            )
    assert dict(collect_tuples(table.read(before=2))) == {"a": None, "c": 1, "d": 0}
    assert dict(collect_tuples(table.read(before=3))) == {"a": None, "d": 0}
    assert collect_tuples(table.changes(2)) == [("c", -1, True)]
    current_df = UpsertTable(spark, str(tmp_path), ["name"]).read()
    assert dict(collect_tuples(current_df)) == {"a": None, "b": 4, "d": 0, "e": 5}
    input_dirs = {Path(path).parent.name for path in current_df.inputFiles()}
    assert input_dirs == {f"batch={SEED_BATCH_ID}", "merged=0-3", "batch=4"}


def test_replace_with_saves_to_shared_folder_and_deletes_previous_files(spark):
    first = save(spark.range(5), "numbers")
    second = first.replace_with(first.rows.filter("id < 3"))
    assert (first.size, second.size, sorted_column_values(second.rows, "id")) == (
        5,
        3,
        [0, 1, 2],
    )
    assert (
        second.files.path.startswith(shared_folder(spark)) and not first.files.exists()
    )


def test_cleanup_deletes_saved_tables_and_preserves_results(spark):
    result_dir = new_folder(spark, "numbers")
    with save(spark.range(5), "numbers") as scoped_table:
        scoped_table.rows.write.parquet(result_dir)
    unscoped_table = save(spark.range(5), "numbers")
    assert unscoped_table.files.exists() and not scoped_table.files.exists()
    cleanup_saved_tables(spark)
    assert (
        not unscoped_table.files.exists()
        and spark.read.parquet(result_dir).count() == 5
    )


def test_releasing_saved_deletes_only_tables_saved_in_scope(spark):
    saved_before = save(spark.range(5), "numbers")
    with releasing_saved():
        saved_inside = save(saved_before.rows, "numbers")
    saved_after = save(saved_before.rows, "numbers")
    assert [
        table.files.exists() for table in (saved_before, saved_inside, saved_after)
    ] == [True, False, True]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://m.example:7077", "local-cluster[2,1,512]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark = mock.Mock(**{"conf.get.return_value": None})
    spark.sparkContext.configure_mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(spark)
