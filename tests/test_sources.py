"""Test file ingestion, archive selection and series fetching."""

import csv
import io
import os
from datetime import date, datetime

import pandas as pd
import pytest
from hypothesis import strategies as st
from macrofund.sources import series
from macrofund.sources.landing import read_landing_folder, unpack_deliveries
from tests.builders import make_df, input_frame
from tests.comparison import assert_same_rows, to_tuples

RANGES_SCHEMA = "series_code bigint, range_start date, range_end date"
records = st.lists(
    st.lists(st.text('ab;"\r\n \xe3\x85\x00\\', max_size=6), min_size=3, max_size=3)
)


def test_unpack_deliveries_handles_special_characters_in_the_path(spark, tmp_path):
    landing_dir = tmp_path / "são paulo 100%"
    files = input_frame(spark, "registry_files", [{"content": b"\xe3;"}])
    unpack_deliveries(files, str(landing_dir), files["file_id"].cast("string"))
    assert (landing_dir / "1").read_bytes() == b"\xe3;"


def test_landing_file_ids_follow_modification_time(spark, tmp_path):
    for name, mtime in (("z.csv", 1_700_000_000), ("later/a.csv", 1_700_000_060)):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name)
        os.utime(tmp_path / name, (mtime, mtime))
    deliveries = read_landing_folder(spark.read, str(tmp_path), "file_id").orderBy(
        "file_id"
    )
    assert to_tuples(deliveries.select("received_at", "content")) == [
        (datetime(2023, 11, 14, 22, 13, 20), b"z.csv"),
        (datetime(2023, 11, 14, 22, 14, 20), b"later/a.csv"),
    ]


def test_load_plan_selects_backfill_delta_or_skip_per_series(spark):
    today = date(2026, 4, 23)
    cases = [
        ("daily", None, "backfill", date(2000, 1, 1)),
        ("daily", "2026-04-18", "delta", date(2026, 4, 19)),
        ("daily", "2026-04-22", "delta", today),
        ("daily", "2026-04-23", "skip", None),
        ("monthly", "2026-04-01", "skip", None),
        ("monthly", "2026-03-01", "delta", date(2026, 3, 2)),
    ]
    catalog_rows = [(code, case[0], "2000-01-01") for code, case in enumerate(cases)]
    catalog = make_df(
        spark, "series_code int, frequency string, start_date date", catalog_rows
    )
    existing_df = make_df(
        spark,
        "series_code int, date date",
        [(code, case[1]) for code, case in enumerate(cases) if case[1]],
    )
    expected = [
        (code, action, start, start and today)
        for code, (*_, action, start) in enumerate(cases)
    ]
    assert_same_rows(
        series.plan_load_ranges(catalog, existing_df, today).drop("last_date"), expected
    )


def test_request_chunks_have_no_gaps_or_overlaps(spark):
    ranges = [(1, "2000-01-01", "2026-04-23"), (2, "2004-02-29", "2013-03-01")]
    ranges += [(3, "2050-01-01", "2026-04-23"), (4, None, None)]
    requests = series.chunk_requests(make_df(spark, RANGES_SCHEMA, ranges))
    assert sorted(
        (code, str(start), str(end)) for code, start, end in to_tuples(requests)
    ) == [
        (1, "2000-01-01", "2009-01-01"),
        (1, "2009-01-02", "2018-01-02"),
        (1, "2018-01-03", "2026-04-23"),
        (2, "2004-02-29", "2013-02-28"),
        (2, "2013-03-01", "2013-03-01"),
    ]


def test_remote_source_fetches_one_chunk_per_request(spark):
    def fetch(code, start, end):
        if (end - start).days > 3650:
            raise ValueError("The range is too long.")
        return pd.Series(
            float("nan") if code == 2 else 0.04,
            pd.date_range(start, end) if code else [],
        )

    ranges = [
        (0, "2020-01-01", "2020-12-31"),
        (1, "2000-01-01", "2020-12-31"),
        (2, "2020-01-01", "2020-01-03"),
    ]
    observations = series.scan_series(
        make_df(spark, RANGES_SCHEMA, ranges),
        series.remote_source(fetch, connections=2),
    )
    counts = observations.groupBy("series_code", "valor").count()
    assert_same_rows(counts, [(1, 0.04, 7671), (2, None, 3)])
