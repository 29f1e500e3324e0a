"""Tests for the shuffles, sorts and output of the jobs' table writes."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from macrofund.catalog import QUERIES
from macrofund.jobs.refresh import refresh_layers
from macrofund.operators import sizing
from macrofund.plans import funds
from macrofund.plans.models import MODELS
from macrofund.storage.merges import insert_if_absent
from macrofund.storage.scratch import materialize
from macrofund.storage.table import by_year
from macrofund.storage.warehouse import REPORTS
from macrofund.streaming.daily import LIVE_FUND_DAILY, add_days
from tests.builders import make_archive, input_frame, make_report
from tests.comparison import assert_same_rows, to_tuples

DAYS = [date(2024, month, day) for month in range(1, 13) for day in (5, 15, 25)]
HISTORY = [
    make_report(str(fund), day, fund + day.day) for fund in range(40) for day in DAYS
]


@pytest.fixture
def plans_of_writes(monkeypatch, capsys):
    """Record Parquet writes and return a function that gets their plans by path substring."""
    original_write = DataFrameWriter.parquet
    writes = []

    def record_and_write(writer, path, **options):
        writes.append((path, writer._df))
        original_write(writer, path, **options)

    def get_plan(df) -> str:
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return lambda substring: [get_plan(df) for path, df in writes if substring in path]


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "FEWEST_ROWS_PER_TASK", 200)


@pytest.fixture
def uneven_archives(spark):
    """Return archives of skewed sizes in a session without auto-broadcast or AQE coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # The records, the overlong fund type and the corrupt archive are synthetic test data.
    records = [f"FI;{fund};2025-01-02;1;1;1;0;0;1" for fund in range(5001)]
    overlong_record = f"{'x' * 51};misfit;2025-01-02;1;1;1;0;0;1"
    archives = [
        make_archive("202501", *records[4001:], overlong_record),
        make_archive("202501", *records[:4000], "FI;undated;;1;1;1;0;0;1"),
        make_archive("202501", records[4000]),
        make_archive("202501", content=b"no archive"),
    ]
    return input_frame(session, "report_archives", archives)


def assert_sorts_only_after_one_shuffle(plan: str) -> None:
    assert (
        plan.count("Exchange ") == 1 and "Sort " not in plan.partition("Exchange ")[2]
    )


def get_join_task_count(plan: str) -> int:
    """Return the join's fixed task count, asserting each side is shuffled once before any sort."""
    _, *sides = plan.partition("SortMergeJoin")[2].split("- Exchange ")
    assert len(sides) == 2 and all(
        "Sort " not in side.partition("Scan")[0] for side in sides
    )
    [[task_count]] = {
        tuple(re.findall(r"(\d+)\), REPARTITION_BY_NUM", side)) for side in sides
    }
    return int(task_count)


def test_daily_update_shuffles_daily_rows_at_most_once_per_table(
    spark, odd, plans_of_writes
):
    QUERIES["daily_update"](spark, odd)
    assert_sorts_only_after_one_shuffle(plans_of_writes("bronze/reports/")[0])
    assert_sorts_only_after_one_shuffle(plans_of_writes("gold/fund_daily/")[-1])
    monthly_plan = plans_of_writes("gold/fund_monthly/")[-1]
    assert (
        "HashAggregate"
        in monthly_plan.partition("FileScan")[0].rpartition("Exchange ")[2]
    )


def test_deduplicates_skewed_key_with_bounded_partition_size(
    spark, small_tasks, capsys
):
    duplicates = [make_report("7", DAYS[4], 99)] * 1000 + [
        make_report("7", DAYS[4], 5, report_id=0)
    ] * 1000
    input_df = input_frame(
        spark, "daily_reports", [*HISTORY, *duplicates, *[make_report(None, None)] * 2]
    )
    deduped_df = funds.deduplicate_reports_by_month(input_df)
    deduped_df.explain()
    assert re.search(
        r"Exchange hashpartitioning.*\n.*GroupLimit.*Partial", capsys.readouterr().out
    )
    assert_same_rows(deduped_df, to_tuples(funds.first_loaded(input_df)))
    assert (
        max(
            size
            for _, size in to_tuples(deduped_df.groupBy(spark_partition_id()).count())
        )
        <= 200
    )


@pytest.mark.parametrize("rows", [0, 1, 10**6, 10**8, 10**11])
def test_task_count_bounds_rows_per_task(rows):
    assert rows / sizing.task_count(rows) <= sizing.MOST_ROWS_PER_TASK


def test_stored_tables_are_compressed_with_zstd(spark, warehouse):
    table = warehouse.table(REPORTS)
    table.replace(input_frame(spark, "daily_reports", HISTORY[:1]))
    [file] = Path(table.path).rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_yearly_partition_pruning_supports_monthly_partition_names():
    names = ["2023", "2023-12-01", "2024", "2024-07-01"]
    assert [
        name for name in names if by_year("day").reaches(name, date(2024, 6, 1))
    ] == names[2:]


def test_silver_refresh_splits_large_history_across_tasks_without_shuffle(
    spark, warehouse, monkeypatch, plans_of_writes
):
    monkeypatch.setattr(sizing, "MOST_ROWS_PER_TASK", 1)
    bronze_table = warehouse.table(REPORTS)
    bronze_table.replace(input_frame(spark, "daily_reports", HISTORY))
    refresh_layers(warehouse, domain="funds", layer="silver", full_refresh=True)
    [plan] = plans_of_writes("silver/fund_reports/")
    assert plan.count("FileScan") > 1 and "Exchange" not in plan
    silver_df = MODELS["fund_reports"].read(warehouse).drop("transformed_at")
    assert_same_rows(silver_df, to_tuples(funds.fund_reports(bronze_table.read())))


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("table_scan", "bronze/reports/"),
        ("range_partitioned_write", "bronze/reports_by_range/"),
        ("data_test_failures", "silver/fund_reports/"),
        ("run_data_tests", "silver/fund_reports/"),
        ("refresh_layers", "silver/fund_reports/"),
        ("fund_reports", "silver/fund_reports/"),
        ("fund_daily", "gold/fund_daily/"),
        ("catch_up_late_reports", "silver/fund_reports/"),
    ],
)
def test_input_reports_are_written_with_one_shuffle(
    spark, odd, plans_of_writes, name, table
):
    QUERIES[name](spark, odd)
    assert_sorts_only_after_one_shuffle(plans_of_writes(table)[0])


def test_resubmitted_fund_history_preserves_original_returns(spark, small_tasks):
    resubmitted_rows = [make_report("7", day, 99) for day in DAYS] * 50
    input_df = input_frame(spark, "daily_reports", HISTORY + resubmitted_rows)
    actual_df, expected_df = (
        funds.fund_daily(funds.fund_reports(deduplicate(input_df)))
        for deduplicate in (funds.first_loaded_by_fund, funds.first_loaded)
    )
    assert_same_rows(actual_df, to_tuples(expected_df))


def test_daily_stream_materializes_only_target_table_columns(
    spark, warehouse, monkeypatch
):
    columns_by_label = {}

    def record_and_materialize(df, label):
        columns_by_label[label] = set(df.columns)
        return materialize(df, label)

    monkeypatch.setattr("macrofund.streaming.daily.materialize", record_and_materialize)
    add_days(warehouse, input_frame(spark, "daily_reports", HISTORY[:3]))
    assert columns_by_label["new"] <= set(LIVE_FUND_DAILY.schema.names)


def test_insert_does_not_broadcast_existing_keys(spark, warehouse, plans_of_writes):
    table = warehouse.table(REPORTS)
    table.replace(input_frame(spark, "daily_reports", HISTORY[:2]))
    result = insert_if_absent(table, input_frame(spark, "daily_reports", HISTORY[:3]))
    assert result.added.count() == 1
    assert "Broadcast" not in plans_of_writes("bronze/reports/")[-1]


@pytest.mark.parametrize("order", [(), ("report_id",)])
@pytest.mark.parametrize(
    ("stored", "offered", "tasks"), [(360, 36, 2), (900, 36, 5), (36, 720, 4)]
)
def test_insert_scales_join_tasks_with_row_count(
    spark, warehouse, small_tasks, plans_of_writes, order, stored, offered, tasks
):
    table = warehouse.table(REPORTS)
    table.replace(input_frame(spark, "daily_reports", HISTORY[:stored]))
    batch_df = input_frame(spark, "daily_reports", HISTORY[-offered:])
    assert insert_if_absent(table, batch_df, *order).added.count() == offered
    assert get_join_task_count(plans_of_writes("bronze/reports/")[-1]) == tasks


def test_insert_partially_deduplicates_skewed_keys_before_shuffle(
    spark, warehouse, small_tasks, plans_of_writes
):
    table = warehouse.table(REPORTS)
    table.replace(input_frame(spark, "daily_reports", HISTORY))
    duplicates = [make_report(fund, DAYS[4], 99) for fund in ("7", "new")] * 1000
    input_rows = [*HISTORY, *duplicates, make_report("new", DAYS[4], 5, report_id=0)]
    result = insert_if_absent(
        table, input_frame(spark, "daily_reports", input_rows), "report_id"
    )
    assert result.offered == len(input_rows)
    assert to_tuples(result.added.select(*REPORTS.key, "vl_quota")) == [
        ("new", DAYS[4], 5)
    ]
    plan = plans_of_writes("bronze/reports/")[-1]
    assert re.search(r"Exchange hashpartitioning.*\n.*GroupLimit.*Partial", plan)


@pytest.mark.parametrize(("order", "copies"), [((), 2), (("report_id",), 1)])
def test_insert_never_matches_null_keys_and_deduplicates_only_with_order_columns(
    spark, warehouse, order, copies
):
    table = warehouse.table(REPORTS)
    rows = [make_report(fund, DAYS[0]) for fund in ("old", None, "new")]
    table.replace(input_frame(spark, "daily_reports", rows[:2] * 2))
    result = insert_if_absent(
        table, input_frame(spark, "daily_reports", rows * 2), *order
    )
    assert_same_rows(result.added.select("cnpj_fundo"), [(None,), ("new",)] * copies)
