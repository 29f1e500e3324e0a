"""Test batch jobs for idempotency, data quality reporting and failure isolation."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from macrofund.jobs.daily import daily_update
from macrofund.jobs.refresh import refresh_layers, summarize_layers
from macrofund.jobs.series import ingest_series
from macrofund.plans.dataset import Dataset
from macrofund.plans.funds import first_loaded
from macrofund.plans.models import MODELS
from macrofund.quality.freshness import RULES, grade_freshness
from macrofund.quality.suite import find_failing_rows, run_data_tests
from macrofund.sources.series import benchmark_catalog, feed_source
from macrofund.storage.scratch import materialize
from macrofund.storage.table import Table
from macrofund.storage.warehouse import OBSERVATIONS, REPORTS
from tests.builders import (
    make_archive,
    make_arrow_table,
    csv_bytes,
    input_frame,
    make_report,
)
from tests.comparison import assert_matches_reference_sql, assert_same_rows, to_tuples

TODAY = date(2025, 2, 5)
RUN_AT = datetime(2025, 2, 5, 3)


def test_same_day_series_ingestion_is_idempotent(spark, warehouse):
    observations = [
        ("2025-02-03", 0.04),
        ("2025-02-04", None),
        ("2025-02-05", 0.05),
        ("2025-02-06", 0.06),
    ]
    feed = [
        {"series_code": 11, "observed_at": day, "valor": value}
        for day, value in observations
    ]
    source = feed_source(input_frame(spark, "series_feed", feed))
    inserted_per_run = [
        ingest_series(warehouse, benchmark_catalog(spark), source, TODAY, RUN_AT)
        for _ in "12"
    ]
    assert [df.count() for df in inserted_per_run] == [2, 0]
    data_dir = Path(warehouse.table(OBSERVATIONS).path, "data")
    assert len({file.parent for file in data_dir.rglob("*") if file.is_file()}) == 1
    audit_df = (
        warehouse.table(OBSERVATIONS)
        .read()
        .select("loaded_on", "ingested_at", "source_api")
    )
    assert to_tuples(audit_df) == [(TODAY, RUN_AT, "BCB_SGS")] * 2


def test_task_retries_do_not_lose_or_duplicate_rows(spark, warehouse, odd):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    reports = Dataset(spark, odd).input("daily_reports")
    flaky_reports = reports.mapInArrow(fail_on_first_attempt, reports.schema)
    silver_model = MODELS["fund_reports"]
    silver_model.store(
        warehouse, silver_model.build(first_loaded(materialize(flaky_reports, "test")))
    )
    assert_matches_reference_sql(
        silver_model.read(warehouse).drop("transformed_at"), odd, "fund_reports"
    )


def get_built_models(warehouse) -> set[str]:
    return {
        name for name, model in MODELS.items() if warehouse.table(model.spec).exists()
    }


def test_model_failure_skips_downstream_models_and_rerun_recovers(
    spark, warehouse, odd
):
    dataset = Dataset(spark, odd)

    def read_with_zero_fx_rates(name):
        df = dataset.bronze(name)
        return df.withColumn("valor", col("valor") * 0) if name == "ptax_daily" else df

    with pytest.raises(Exception, match="BY_ZERO"):
        refresh_layers(warehouse, read_with_zero_fx_rates)
    assert set(MODELS) - get_built_models(warehouse) == {
        "fx_daily",
        "macro_monthly",
        "macro_daily",
        "fund_monthly",
    }
    refresh_layers(warehouse, dataset.bronze)
    assert_matches_reference_sql(summarize_layers(warehouse), odd, "refresh_layers")


def test_daily_update_skips_only_models_downstream_of_a_failed_load(spark, warehouse):
    catalog_entry = {
        "kind": "inflation",
        "start_date": "2025-01-01",
        "target_table": "ipca_monthly",
    }
    catalog = input_frame(
        spark, "series_catalog", [catalog_entry | {"series_code": n} for n in (11, 12)]
    )
    files = input_frame(
        spark, "registry_files", [{"content": csv_bytes("CNPJ_FUNDO", "a")}]
    )
    archives = input_frame(
        spark, "report_archives", [make_archive("202501", "FI;a;2025-01-02")]
    )

    def run_update(inflation: float) -> dict[str, tuple[int, int]]:
        observations = [(11, inflation), (12, 0.7)]
        feed = [
            {"series_code": c, "observed_at": "2025-01-01", "valor": v}
            for c, v in observations
        ]
        source = feed_source(input_frame(spark, "series_feed", feed))
        summary = daily_update(warehouse, catalog, source, files, archives, TODAY)
        return {row[0]: row[1:3] for row in to_tuples(summary) if row[2]}

    with pytest.raises(Exception, match="OUT_OF_RANGE"):
        run_update(100.0)
    unaffected_models = {"active_funds", "fund_reports", "fund_daily"}
    assert (
        get_built_models(warehouse) == unaffected_models
        and not warehouse.table(OBSERVATIONS).exists()
    )
    assert run_update(0.5) == {
        "inflation_monthly": (0, 1),
        "fund_reports": (1, 1),
        "fund_daily": (1, 1),
        "fund_monthly": (0, 1),
    }
    assert warehouse.bronze("ipca_monthly").first().valor == 0.5


def test_refresh_can_be_limited_to_a_domain_or_layer(spark, warehouse, odd):
    refresh_layers(
        warehouse,
        Dataset(spark, odd).bronze,
        domain="funds",
        layer="silver",
        run_at=RUN_AT,
    )
    assert get_built_models(warehouse) == {"active_funds", "fund_reports"}
    assert MODELS["active_funds"].read(warehouse).first().transformed_at == RUN_AT
    with pytest.raises(LookupError, match="macro_monthly"):
        refresh_layers(warehouse, domain="funds", layer="gold")
    with pytest.raises(ValueError):
        refresh_layers(warehouse, layer="platinum")


def test_only_full_refresh_loads_rows_older_than_the_lookback_window(spark, warehouse):
    def load_and_count_silver_rows(*days, **options):
        reports = input_frame(
            spark, "daily_reports", [make_report("a", day) for day in days]
        )
        warehouse.table(REPORTS).append(reports)
        refresh_layers(warehouse, domain="funds", layer="silver", **options)
        return MODELS["fund_reports"].read(warehouse).count()

    assert load_and_count_silver_rows("2024-06-28") == 1
    assert load_and_count_silver_rows("2024-07-01", "2020-01-02") == 2
    assert load_and_count_silver_rows(full_refresh=True) == 3


def test_each_data_test_type_detects_an_injected_violation(spark):
    fund = {
        "cnpj_fundo": "a",
        "tp_fundo": "FI",
        "denom_social": "A",
        "sit": "LIQUIDAÇÃO",
    }
    rows_by_table = {
        "active_funds": [
            fund,
            fund | {"sit": "liquidação", "fundo_exclusivo": "X", "tp_fundo": None},
        ],
        "fund_daily": [
            make_report("a", TODAY),
            make_report("b", TODAY),
            make_report("b", "2024-01-02"),
        ],
    }

    def read_table(name):
        rows = [row | {"transformed_at": RUN_AT} for row in rows_by_table.get(name, [])]
        return spark.createDataFrame(make_arrow_table(MODELS[name].spec.schema, rows))

    assert_same_rows(
        run_data_tests(read_table).filter("status != 'pass'").drop("severity"),
        [
            ("active_funds", "tp_fundo", "not_null", 1, "error"),
            ("active_funds", "cnpj_fundo", "unique", 1, "error"),
            ("active_funds", "sit", "accepted_values", 1, "error"),
            ("active_funds", "fundo_exclusivo", "accepted_values", 1, "warn"),
            ("fund_daily", "cnpj_fundo", "relationships", 2, "warn"),
        ],
    )
    rows_by_table["fx_daily"] = [
        {"date": TODAY, "taxa_cambio": rate} for rate in (5, None)
    ]
    assert_same_rows(
        find_failing_rows(read_table),
        [
            ("fx_daily", "taxa_cambio", "not_null", "error", None, TODAY, None),
            *[("fx_daily", "date", "unique", "error", None, TODAY, "2025-02-05")] * 2,
            ("active_funds", "tp_fundo", "not_null", "error", "a", None, None),
            *[("active_funds", "cnpj_fundo", "unique", "error", "a", None, "a")] * 2,
            (
                "active_funds",
                "sit",
                "accepted_values",
                "error",
                "a",
                None,
                "liquidação",
            ),
            (
                "active_funds",
                "fundo_exclusivo",
                "accepted_values",
                "warn",
                "a",
                None,
                "X",
            ),
            ("fund_daily", "cnpj_fundo", "relationships", "warn", "b", TODAY, "b"),
            (
                "fund_daily",
                "cnpj_fundo",
                "relationships",
                "warn",
                "b",
                date(2024, 1, 2),
                "b",
            ),
        ],
    )


@pytest.mark.parametrize(
    ("updated_at", "age", "status"),
    [
        ("2025-02-05T03:00:01.9", -1, "pass"),
        ("2025-02-04T00:59:59.5", 26 * 3600, "pass"),
        ("2025-02-04T00:59:59", 26 * 3600 + 1, "warn"),
        ("2025-02-03T00:59:59", 50 * 3600 + 1, "error"),
    ],
)
def test_freshness_thresholds(spark, updated_at, age, status):
    registry = input_frame(spark, "fund_registry", [{"updated_at": updated_at}])
    assert to_tuples(grade_freshness(registry, RULES["fund_registry"], RUN_AT))[0][
        1:
    ] == (age, status)
