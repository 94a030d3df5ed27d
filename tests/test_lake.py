"""Tests for lake tables, date-partitioned stores, file formats and scratch space."""

import json
import os
from dataclasses import replace
from datetime import date, datetime
from math import inf, nan
from pathlib import Path
from types import SimpleNamespace

import pytest

from emberline.errors import ConcurrentWriteError, KeyConflictError
from emberline.operators.loading import append_new_rows, insert_unique, truncate_reload
from emberline.schemas import CUSTOMERS, SENSOR_LOGS
from emberline.sources.dated import BatchLayout
from emberline.sources.formats import CSV, JSON_LINES, PARQUET
from emberline.sources.location import Location
from emberline.sources.scratch import materialize, scratch_scope, get_scratch_root
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.faults import expect_fault, inject_fault, snapshot_file_mtimes
from tests.support.tables import at, make_dataframe

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (4, 5, 6))


def logs(spark, *entries):
    return make_dataframe(
        spark, [("S", None, celsius, "on", ds) for ds, celsius in entries], SENSOR_LOGS
    )


def users(spark, *ids):
    return make_dataframe(
        spark, [(key, 700) for key in ids], "user_id string, credit_score int"
    )


def test_creating_existing_table_preserves_rows(spark, lake):
    lake.customers().append(users(spark, "a"))
    assert_rows_equal(lake.customers().read(), [("a", None, None, 700, None, None)])


def test_truncate_preserves_schema(spark, lake):
    table = lake.customers()
    table.append(users(spark, "a"))
    table.truncate()
    assert table.read().count() == 0 and table.read().schema == CUSTOMERS


def test_reading_missing_table_raises(lake):
    with pytest.raises(FileNotFoundError):
        lake.table("absent").read()


def test_missing_origin_raises_without_creating_table(lake, tmp_path):
    with pytest.raises(FileNotFoundError):
        replace(lake, origin=str(tmp_path / "absent")).customers()
    assert not lake.table("customers").exists()


def test_reading_partitioned_store_as_table_raises(spark, lake):
    lake.dated("logs").replace(logs(spark, (MONDAY, 1.0)))
    with pytest.raises(ValueError, match="holds a parquet store by ds, not a table"):
        lake.table("logs").read()


def test_partitioned_origin_is_read_but_not_modified(spark, lake, tmp_path):
    origin = str(tmp_path / "origin")
    logs(spark, (MONDAY, 1.0), (TUESDAY, 2.0)).write.partitionBy("ds").parquet(origin)
    mtimes_before = snapshot_file_mtimes(origin)
    table = lake.table("logs").create_if_absent(SENSOR_LOGS, origin)
    table.append(logs(spark, (WEDNESDAY, 3.0)))
    table.rewrite(lambda df: df.filter("temperature > 1"))
    assert_rows_equal(
        table.read().select("ds", "temperature"), [(TUESDAY, 2.0), (WEDNESDAY, 3.0)]
    )
    assert snapshot_file_mtimes(origin) == mtimes_before


@pytest.mark.parametrize("change", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, lake, change):
    table = lake.table("numbers")
    table.append(spark.range(3))
    with expect_fault():
        getattr(table, change)(
            spark.range(100).union(inject_fault(spark.range(1), "id"))
        )
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])


def test_reader_keeps_snapshot_after_overwrite(spark, lake):
    table = lake.table("numbers")
    table.append(spark.range(3))
    snapshot_df = table.read()
    assert table.superseded_folders() == []
    table.replace(spark.range(1))
    assert (snapshot_df.count(), table.read().count()) == (3, 1)
    assert spark.read.parquet(*table.superseded_folders()).count() == 3


def test_rewrite_raises_on_concurrent_write(spark, lake):
    table = lake.table("numbers")
    table.append(spark.range(1))

    def simulate_concurrent_append(df):
        lake.table("numbers").append(spark.range(5, 6))
        return df

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(simulate_concurrent_append)
    assert_rows_equal(table.read(), [(0,), (5,)])


def test_conditional_append_rejects_stale_version(spark, lake):
    table = lake.customers()
    base_version = table.version()
    table.append(users(spark, "a"), if_version=base_version)
    with pytest.raises(ConcurrentWriteError):
        table.append(users(spark, "a"), if_version=base_version)


def test_rerun_overwrites_only_its_own_report(spark, lake):
    next_run = replace(lake, run_at=datetime(2024, 3, 19))
    for run, number in [(lake, 1), (next_run, 2), (next_run, 3)]:
        run.report("numbers", spark.range(number, number + 1))
    assert_rows_equal(
        lake.table("reports/numbers").read(), [(1, lake.run_at), (3, next_run.run_at)]
    )


def test_compaction_preserves_rows_marks_and_last_append_idempotency(spark, lake):
    table = lake.table("users")
    for batch_id, key in enumerate("aabc"):
        table.append(users(spark, key), label=str(batch_id), marks={"last": batch_id})
    table.compact()
    table.append(users(spark, "c"), label="3")
    assert_rows_equal(table.read(), [(key, 700) for key in "aabc"])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    mtimes_before = snapshot_file_mtimes(table.root)
    table.compact()
    assert snapshot_file_mtimes(table.root) == mtimes_before and table.marks() == {
        "last": 3
    }


def test_compaction_rewrites_only_partitions_with_multiple_appends(spark, lake):
    store = lake.dated("logs")
    entries = [(MONDAY, 1.0), (TUESDAY, 2.0), (TUESDAY, 2.0)]
    store.append(logs(spark, *entries[:2]))
    store.append(logs(spark, *entries[2:]))
    monday_locations = store.locations([MONDAY])
    store.compact()
    assert_rows_equal(store.read().select("ds", "temperature"), entries)
    assert (
        store.locations([MONDAY]) == monday_locations
        and len(store.read([TUESDAY]).inputFiles()) == 1
    )


@pytest.mark.parametrize("keys", [["new", "stored"], ["new", "new"], ["new", None]])
def test_key_conflict_rejects_entire_insert(spark, lake, keys):
    table = lake.customers()
    insert_unique(
        table, users(spark, "stored", "Stored", "stored "), "user_id", lake.run_at
    )
    mtimes_before = snapshot_file_mtimes(table.root)
    with pytest.raises(KeyConflictError):
        insert_unique(table, users(spark, *keys), "user_id", lake.run_at)
    assert snapshot_file_mtimes(table.root) == mtimes_before


def test_truncate_reload_keeps_only_new_rows(spark, lake):
    table = lake.customers()
    insert_unique(table, users(spark, "a", "b"), "user_id", datetime(2020, 1, 1))
    truncate_reload(table, users(spark, "b"), "user_id", lake.run_at)
    assert_rows_equal(table.read(), [("b", None, None, 700, None, lake.run_at)])


@pytest.mark.parametrize("prefix", [None, "data_"])
def test_replace_overwrites_only_target_partition_even_with_empty_input(
    spark, lake, prefix
):
    store = lake.dated("logs", BatchLayout(prefix=prefix))
    store.replace(logs(spark, (MONDAY, 1.0), (TUESDAY, 2.0), (WEDNESDAY, 3.0)))
    (tuesday_path,) = store.locations([TUESDAY])["2024-03-05"]
    mtimes_before = snapshot_file_mtimes(tuesday_path)
    assert store.replace(logs(spark, (WEDNESDAY, 4.0))) == ["2024-03-06"]
    assert store.replace(logs(spark), [MONDAY]) == ["2024-03-04"]
    assert_rows_equal(
        store.read().select("ds", "temperature"), [(TUESDAY, 2.0), (WEDNESDAY, 4.0)]
    )
    assert snapshot_file_mtimes(tuesday_path) == mtimes_before


def test_read_by_date_prunes_other_partitions(spark, lake):
    store = lake.dated("logs")
    store.replace(logs(spark, (MONDAY, 1.0), (TUESDAY, 2.0)))
    pruned_df = store.read([TUESDAY, WEDNESDAY])
    assert [Path(file).parent.name for file in pruned_df.inputFiles()] == [
        "ds=2024-03-05"
    ]
    assert store.read([WEDNESDAY]).count() == 0


def test_append_new_rows_skips_duplicates(spark, lake):
    store = lake.dated("logs")
    append_new_rows(store, logs(spark, (MONDAY, 1.0), (MONDAY, 1.0)), ["temperature"])
    for _ in range(2):
        append_new_rows(
            store, logs(spark, (MONDAY, 1.0), (MONDAY, 2.0)), ["temperature"]
        )
    assert_rows_equal(store.read().select("temperature"), [(1.0,), (2.0,)])


@pytest.mark.parametrize(
    "file_format", [PARQUET, JSON_LINES, CSV], ids=lambda f: f.source
)
def test_strings_and_numbers_round_trip_in_each_format(spark, lake, file_format):
    texts = [
        None,
        " a ",
        "a\r\nb",
        "\r",
        "\n",
        '"',
        '\\"',
        "a\\",
        "#",
        "\0",
        "null",
        "\ufeff🔥",
    ]
    numbers = [None, nan, inf, -inf, 0.1 + 0.2, 5e-324, 1e23]
    rows = [(text, text, number, text, MONDAY) for text in texts for number in numbers]
    store = lake.dated("logs", BatchLayout(format=file_format))
    store.replace(make_dataframe(spark, rows, SENSOR_LOGS))
    assert_rows_equal(store.read(), rows)


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_file = materialize(spark.range(1)).inputFiles()[0]
        assert (
            Location(spark, scoped_file)
            .uri()
            .startswith(Location(spark, get_scratch_root(spark)).uri())
        )
    assert not Location(spark, scoped_file).exists()
    assert collect_rows(outer_df) == [(0,)]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert get_scratch_root(configured_spark) == "hdfs:///work"
