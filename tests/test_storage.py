"""Tests for table storage (atomicity, idempotency, partition pruning) and JDBC publishing."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error, rand, when

from macrofund.schemas import DATE, INT, TEXT, columns
from macrofund.storage.database import SETTINGS_PREFIX, Database
from macrofund.storage.merges import insert_if_absent, merge_lookback, upsert
from macrofund.storage.scratch import materialize, scratch_block, scratch_folder
from macrofund.storage.table import TableSpec, by_month
from macrofund.storage.year_ranges import (
    REPORTS_BY_RANGE,
    OUT_OF_RANGE_REPORTS,
    write_by_range,
)
from tests.builders import make_df, input_frame, make_report
from tests.comparison import assert_same_rows, to_tuples

SPEC = TableSpec(
    "test",
    "days",
    columns(key=TEXT, day=DATE, value=INT),
    ("key", "day"),
    by_month("day"),
)
STORED_ROWS = [
    ("a", "2024-01-15", 1),
    ("a", "2024-03-31", 1),
    ("b", "2024-03-05", None),
]


def days(spark, *rows):
    return make_df(spark, "key string, day date, value int", rows)


def inject_write_failure(df):
    return df.withColumn(
        "value", when(rand() < 2, raise_error(lit("disk full"))).cast("int")
    )


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(SPEC)
    table.replace(days(spark, *STORED_ROWS))
    return table


def assert_table_rows(table, *expected_rows):
    assert_same_rows(table.read(), to_tuples(days(table.spark, *expected_rows)))


def test_missing_table_reads_as_empty(warehouse):
    table = warehouse.table(SPEC)
    assert (
        not table.exists()
        and table.read().isEmpty()
        and table.read().schema == SPEC.schema
    )


def test_insert_if_absent_skips_existing_keys_and_deduplicates_batch(spark, table):
    batch_df = days(
        spark, ("b", "2024-03-05", 7), ("c", "2019-01-01", 3), ("c", "2019-01-01", 2)
    )
    first_run, second_run = (
        insert_if_absent(table, batch_df, "value") for _ in range(2)
    )
    assert (first_run.offered, to_tuples(first_run.added)) == (
        3,
        [("c", date(2019, 1, 1), 2)],
    )
    assert (second_run.offered, to_tuples(second_run.added)) == (3, [])
    assert_table_rows(table, *STORED_ROWS, ("c", "2019-01-01", 2))


def test_empty_batch_writes_no_files(spark, table):
    paths_before = sorted(Path(table.path).rglob("*"))
    assert insert_if_absent(table, days(spark)).offered == 0
    upsert(table, days(spark))
    assert sorted(Path(table.path).rglob("*")) == paths_before


@pytest.mark.parametrize("write", ["replace", "append", "amend", "replace_periods"])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table, write):
    batch_df = days(spark, ("c", "2024-03-01", 5))
    with pytest.raises(Exception, match="disk full"):
        getattr(table, write)(inject_write_failure(batch_df))
    assert_table_rows(table, *STORED_ROWS)
    getattr(table, write)(batch_df)
    assert table.read().filter("key = 'c'").count() == 1


def test_replacing_table_from_itself_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("key = 'b'"))
    assert_table_rows(table, STORED_ROWS[2])
    assert snapshot_df.count() == 3


def test_merge_lookback_uses_30_day_window_and_skips_other_partitions(spark, table):
    january_files = table.read(["2024-01-01"]).inputFiles()
    source_rows = [
        ("a", "2024-01-15", 9),
        ("c", "2024-02-29", 9),
        ("c", "2024-03-01", 9),
        ("a", "2024-03-31", 9),
    ]
    merge_lookback(table, days(spark, *source_rows))
    assert_table_rows(table, STORED_ROWS[0], STORED_ROWS[2], *source_rows[2:])
    assert table.read(["2024-01-01"]).inputFiles() == january_files


def test_merge_lookback_loads_all_rows_into_empty_table(spark, table):
    table.replace(days(spark))
    merge_lookback(table, days(spark, *STORED_ROWS))
    assert_table_rows(table, *STORED_ROWS)


def test_merge_lookback_applies_future_cutoff_and_logs_warning(spark, table, caplog):
    merge_lookback(table, days(spark, ("z", "2205-01-02", 1)), today=date(2024, 4, 1))
    assert "frozen" not in caplog.text
    merge_lookback(table, days(spark, ("a", "2024-04-01", 1)), today=date(2024, 4, 2))
    assert "days is frozen" in caplog.text and "2204-12-03" in caplog.text
    assert_table_rows(table, *STORED_ROWS, ("z", "2205-01-02", 1))


def test_read_returns_latest_amendment_before_and_after_compaction(
    spark, table, monkeypatch
):
    monkeypatch.setattr("macrofund.storage.table.MAX_AMENDMENTS", 3)
    for value, expected_file_count in enumerate([4, 6, 5, 4]):
        changes = [("b", "2024-03-05", value), ("c", "2024-05-01", value)]
        table.amend(days(spark, *changes))
        assert_table_rows(table, *STORED_ROWS[:2], *changes)
        assert len(table.read().inputFiles()) == expected_file_count


def test_unused_folders_lists_only_unreferenced_folders(spark, table):
    assert table.unused_folders() == []
    [march_file] = table.read(["2024-03-01"]).inputFiles()
    upsert(table, days(spark, ("b", "2024-03-05", 4)))
    [unused] = table.unused_folders()
    assert unused in march_file and not any(
        unused in file for file in table.read().inputFiles()
    )


def test_compaction_leaves_one_file_per_partition_and_preserves_rows(spark, table):
    new_rows = [(f"new {n}", "2024-03-01", n) for n in range(5)]
    for row in new_rows:
        table.append(days(spark, row))
    january_files = table.read(["2024-01-01"]).inputFiles()
    table.compact()
    assert_table_rows(table, *STORED_ROWS, *new_rows)
    assert (
        len(table.read().inputFiles()) == 2
        and january_files[0] in table.read().inputFiles()
    )


def test_year_ranges_prune_partitions_and_quarantine_out_of_range_dates(
    spark, warehouse
):
    dates = [
        "1999-12-31",
        "2000-01-01",
        "2020-12-31",
        "2021-01-01",
        "2026-12-31",
        "2027-01-01",
    ]
    write_by_range(
        warehouse,
        input_frame(spark, "daily_reports", [make_report("a", day) for day in dates]),
    )
    table = warehouse.table(REPORTS_BY_RANGE)
    assert table.periods() == ["2021", "2026", "hist"]
    assert table.read_since(date(2020, 12, 31)).count() == 3
    assert len(table.read_since(date(2022, 1, 1)).inputFiles()) == 1
    assert warehouse.table(OUT_OF_RANGE_REPORTS).read().count() == 2


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(1), "test").inputFiles()
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(root.removeprefix("file:") in file for file in files)


def test_scratch_block_deletes_only_folders_created_inside_it(spark):
    outer = scratch_folder(spark, "test")
    with scratch_block():
        inner = scratch_folder(spark, "test")
    assert [Path(uri.removeprefix("file:")).exists() for uri in (outer, inner)] == [
        True,
        False,
    ]


def test_publish_round_trips_values_and_overwrites_existing_rows(spark):
    ddl = "name string, day date, amount decimal(22,8), count int"
    rows = [
        ("Ação  ", "2024-02-29", "-99999999999999.99999999", 1),
        ("x" * 40_000, None, None, None),
    ]
    expected_df = make_df(
        spark,
        ddl,
        [*rows, (None, "2018-11-04", "0.00000001", 0), ("", "2020-01-01", 0, 2)],
    )
    database = Database.in_process(spark)
    database.publish(make_df(spark, ddl, rows), "app.figures")
    database.publish(expected_df, "app.figures")
    actual_df = database.read("app.figures", split_on="day")
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, to_tuples(expected_df))


def test_failed_publish_preserves_existing_rows(spark):
    database = Database.in_process(spark)
    database.publish(days(spark, *STORED_ROWS), "days")
    with pytest.raises(Exception, match="disk full"):
        database.publish(inject_write_failure(days(spark, *STORED_ROWS)), "days")
    assert database.read("days", split_on="day").count() == 3


def test_duplicates_from_task_retry_are_not_published(spark, monkeypatch):
    original_write, calls = Database._write, []

    def duplicate_first_write(database, df, table, mode):
        calls.append(table)
        original_write(database, df.union(df) if len(calls) == 1 else df, table, mode)

    monkeypatch.setattr(Database, "_write", duplicate_first_write)
    database = Database.in_process(spark)
    database.publish(days(spark, *STORED_ROWS), "days")
    assert database.read("days", split_on="day").count() == 3


def test_database_loads_settings_hides_password_and_rejects_unsafe_table_name(spark):
    session = spark.newSession()
    assert Database.from_settings(session) is None
    # Dummy credentials for this test.
    config = {
        "url": "jdbc:postgresql://db.invalid/funds",
        "user": "reader",
        "password": "not-real",
    }
    for name, value in config.items():
        session.conf.set(SETTINGS_PREFIX + name, value)
    database = Database.from_settings(session)
    assert {"url": database.url, **database.credentials} == config
    assert "not-real" not in repr(database)
    with pytest.raises(ValueError):
        database.publish(days(spark), "days; DROP TABLE days")
