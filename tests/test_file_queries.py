"""Queries over CSV files and ZIP archives match a sequential reference implementation."""

from datetime import date, timedelta

from macrofund.catalog import QUERIES
from macrofund.schemas import BENCHMARK_VALUES, REPORT_KEY, REPORT_VALUES
from tests import brute_force
from tests.brute_force import read_input_rows
from tests.comparison import assert_same_rows, run_reference_sql, to_tuples
from tests.odd_inputs import write_inputs


def open_archives(folder):
    archives = read_input_rows(folder, "report_archives")
    return {
        row["archive_id"]: brute_force.open_archive(row["content"]) for row in archives
    }


def test_edge_case_archives_cover_every_status(odd):
    statuses = {archive["status"] for archive in open_archives(odd).values()}
    assert statuses == {"unreadable", "no_csv", "no_key", "empty", "misfit", "ok"}


def yearly_backfill(folder):
    archives = read_input_rows(folder, "yearly_archives")
    return brute_force.backfill(archives, brute_force.open_every_member).values()


def test_stream_report_ingest_matches_reference(spark, folder):
    zip_archives = [
        a
        for a in read_input_rows(folder, "report_archives")
        if a["source_url"].endswith(".zip")
    ]
    expected = brute_force.load_archives(zip_archives)
    assert_same_rows(QUERIES["stream_report_ingest"](spark, folder), expected.values())


def merged_registry(folder):
    files = read_input_rows(folder, "registry_files")
    return brute_force.merge_registry_files(
        read_input_rows(folder, "fund_registry"), files
    )


def test_headline_pipeline_matches_reference(spark, folder, tmp_path):
    reports = read_input_rows(folder, "daily_reports")
    backfilled = brute_force.backfill(
        read_input_rows(folder, "report_archives")
    ).values()
    columns = (*REPORT_KEY, *REPORT_VALUES, "source_url")
    rows_with_ids = enumerate(backfilled, reports[-1]["report_id"] + 1)
    reports += [
        dict(zip(columns, row), report_id=report_id) for report_id, row in rows_with_ids
    ]
    series = {name: read_input_rows(folder, name) for name in BENCHMARK_VALUES}
    input_dir = write_inputs(
        tmp_path,
        {"daily_reports": reports, "fund_registry": merged_registry(folder), **series},
    )

    managers_by_month = (
        run_reference_sql(input_dir, "rated_months")
        .to_pandas()
        .groupby("ano_mes")["gestor"]
    )
    shares = run_reference_sql(input_dir, "share_beating_rate").to_pydict()
    expected = zip(
        shares["ano_mes"],
        managers_by_month.size(),
        managers_by_month.nunique(),
        shares["pct_bateu_selic"],
    )
    assert_same_rows(QUERIES["files_to_headline"](spark, folder), expected)


def test_daily_update_matches_reference(spark, sample, tmp_path):
    today, reports = date(2025, 2, 7), read_input_rows(sample, "daily_reports")
    cutoff = max(row["dt_comptc"] for row in reports) - timedelta(days=30)
    archives = read_input_rows(sample, "report_archives")
    january_archives = [
        a for a in archives if a["source_url"].endswith("/inf_diario_fi_202501.zip")
    ]
    columns = (*REPORT_KEY, *REPORT_VALUES, "source_url")
    rows_with_ids = enumerate(
        brute_force.load_archives(january_archives).values(),
        reports[-1]["report_id"] + 1,
    )
    reports += [
        dict(zip(columns, row), report_id=n)
        for n, row in rows_with_ids
        if row[1] >= cutoff
    ]

    catalog = read_input_rows(sample, "series_catalog")
    feed = [
        row
        for row in read_input_rows(sample, "series_feed")
        if row["published_at"].date() <= today
    ]
    feed_dir = write_inputs(tmp_path, {"series_feed": feed, "series_catalog": catalog})
    observations = to_tuples(run_reference_sql(feed_dir, "clean_observations"))
    series = {}
    for name in BENCHMARK_VALUES:
        code = min(row["series_code"] for row in catalog if row["target_table"] == name)
        existing_rows = read_input_rows(sample, name)
        new_rows = [
            row
            for row in observations
            if row[0] == code and existing_rows[-1]["date"] < row[1] <= today
        ]
        series[name] = existing_rows + [
            {"date": row[1], "valor": row[2]} for row in new_rows
        ]

    updated_inputs = {
        "daily_reports": reports,
        "fund_registry": merged_registry(sample),
        **series,
    }
    summary_after = to_tuples(
        run_reference_sql(write_inputs(tmp_path, updated_inputs), "refresh_layers")
    )
    counts_before = {
        row[0]: row[1] for row in to_tuples(run_reference_sql(sample, "refresh_layers"))
    }
    expected = [
        (name, counts_before[name], *metrics) for name, *metrics in summary_after
    ]
    assert sum(row[2] > row[1] for row in expected) >= 5
    assert_same_rows(QUERIES["daily_update"](spark, sample), expected)
