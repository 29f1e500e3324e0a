"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import os
from collections import Counter
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from macrofund.jobs.bootstrap import adopt_registry
from macrofund.plans.dataset import Dataset
from macrofund.sources.inputs import read_deliveries
from macrofund.storage.scratch import scratch_folder
from macrofund.storage.table import Table
from macrofund.storage.warehouse import REGISTRY
from macrofund.streaming import daily, ingest, totals
from macrofund.streaming.runner import replay
from tests.brute_force import load_archives
from tests.builders import input_frame, make_report
from tests.comparison import assert_same_rows, run_reference_sql, to_tuples

STREAMS = {
    "stream_fund_daily": (
        daily.stream_fund_daily,
        "daily_reports",
        daily.LIVE_FUND_DAILY,
    ),
    "stream_fund_monthly": (
        totals.stream_fund_monthly,
        "daily_reports",
        totals.LIVE_FUND_MONTHLY,
    ),
    "stream_manager_flows": (
        totals.stream_manager_flows,
        "daily_reports",
        totals.LIVE_MANAGER_FLOWS,
    ),
    "stream_registry_upsert": (
        ingest.stream_registry_lines,
        "registry_lines",
        REGISTRY,
    ),
    "stream_reject_monitor": (
        ingest.stream_reject_counts,
        "report_lines",
        ingest.HOURLY_REJECTS,
    ),
}


@pytest.fixture
def crash_and_resume(warehouse, monkeypatch):
    """Return a helper to crash and restart a stream after its first write to any of `layers`."""
    original_publish = Table._publish

    def start(start_stream, stream_df, layers=("bronze", "live", "quarantine")):
        def publish_and_crash(table, *args):
            original_publish(table, *args)
            if table.spec.layer in layers:
                raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Table, "_publish", publish_and_crash)
            start_stream(warehouse, stream_df).awaitTermination()
        return start_stream(warehouse, stream_df)

    return start


@pytest.mark.parametrize("name", STREAMS)
def test_crash_after_write_causes_no_loss_or_duplicates(
    warehouse, odd, crash_and_resume, name
):
    start_stream, source_name, spec = STREAMS[name]
    dataset = Dataset(warehouse.spark, odd)
    adopt_registry(warehouse, dataset)
    history_df = dataset.input(source_name)
    replay(
        history_df,
        history_df.columns[0],
        partial(crash_and_resume, start_stream),
        batches=2,
    )
    expected = run_reference_sql(odd, name)
    assert_same_rows(
        warehouse.table(spec).read().select(expected.column_names), to_tuples(expected)
    )


def rows_written(warehouse, process_batch: Callable, batch) -> Counter:
    """Run `process_batch(batch)` and return the row count of new Parquet files per table."""
    root = Path(warehouse.root)
    files_before = set(root.rglob("*.parquet"))
    row_counts = Counter()
    process_batch(batch)
    for file in set(root.rglob("*.parquet")) - files_before:
        row_counts[file.relative_to(root).parts[1]] += pq.read_metadata(file).num_rows
    return row_counts


def test_late_report_recomputes_next_return_without_rewriting_other_partitions(
    spark, warehouse
):
    table = warehouse.table(daily.LIVE_FUND_DAILY)
    add_days = partial(daily.add_days, warehouse)
    make_batch = partial(input_frame, spark, "daily_reports")
    initial_prices = {
        "2022-01-10": 10,
        "2023-05-02": 30,
        "2023-05-03": 33,
        "2024-01-02": 66,
    }
    add_days(
        make_batch(
            [make_report("a", day, price) for day, price in initial_prices.items()]
        )
    )
    unaffected_partitions = ["2022-01-01", "2024-01-01"]
    files_before = table.read(unaffected_partitions).inputFiles()

    add_days(make_batch([make_report("a", "2022-09-01", 20)]))
    df = (
        table.read()
        .orderBy("dt_comptc")
        .select("vl_quota_anterior", "rentabilidade_diaria_pct")
    )
    assert to_tuples(df) == [(None, None), (10, 100), (20, 50), (30, 10), (33, 100)]
    assert table.read(unaffected_partitions).inputFiles() == files_before


def test_report_batch_writes_only_changed_rows(spark, warehouse):
    def process_batch(rows):
        batch_df = input_frame(spark, "daily_reports", rows)
        daily.add_days(warehouse, batch_df)
        totals.add_to_months(warehouse.table(totals.LIVE_FUND_MONTHLY), batch_df)
        totals.add_to_weeks(warehouse, batch_df)

    days = [f"2024-0{month}-{day}" for month in (1, 2, 3) for day in (10, 20, 28)]
    history = [make_report(str(fund), day, 1) for fund in range(20) for day in days]
    process_batch(history)
    assert not rows_written(
        warehouse, process_batch, [row | {"vl_quota": 2} for row in history[::7]]
    )
    assert rows_written(
        warehouse, process_batch, [history[0], make_report("7", "2024-02-15", 2)]
    ) == {"fund_daily": 2, "fund_monthly": 1, "fund_flows": 1, "manager_flows": 1}


def test_registry_batch_writes_only_changed_funds(spark, warehouse):
    def process_batch(rows):
        ingest.apply_registry_lines(
            warehouse, input_frame(spark, "registry_lines", rows)
        )

    lines = [{"cnpj_fundo": str(fund)} for fund in range(20)]
    process_batch(lines)
    invalid = {"cnpj_fundo": "3", "dt_reg": "soon"}
    assert dict(rows_written(warehouse, process_batch, [*lines, invalid])) == {
        "registry_lines": 1
    }
    updated = {"cnpj_fundo": "3", "gestor": "Brisa", "line_id": 99}
    assert dict(rows_written(warehouse, process_batch, [updated])) == {
        "fund_registry": 1
    }


def test_running_stream_picks_up_new_files_and_cleans_up_scratch_dirs(
    spark, warehouse, tmp_path
):
    scratch_root = Path(scratch_folder(spark, "test").removeprefix("file:")).parent
    dirs_before = set(scratch_root.glob("upsert-*"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    lines_df = read_deliveries(spark.readStream, str(input_dir), "report_lines")
    counts_table = warehouse.table(ingest.HOURLY_REJECTS)
    batches = [
        (
            [make_report("a", "2024-01-02")] * 49 + [make_report("", None)],
            (50, 1, 0, False),
        ),
        ([make_report("a", "soon")], (51, 1, 1, True)),
    ]
    query = ingest.stream_reject_counts(warehouse, lines_df, every="200 milliseconds")
    try:
        for rows, expected in batches:
            input_frame(spark, "report_lines", rows).write.mode("append").parquet(
                str(input_dir)
            )
            query.processAllAvailable()
            assert to_tuples(counts_table.read().drop("hour_start")) == [expected]
    finally:
        query.stop()
    assert set(scratch_root.glob("upsert-*")) <= dirs_before
