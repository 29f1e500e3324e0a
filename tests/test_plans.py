"""Test the physical plan properties that performance at scale depends on."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from macrofund.catalog import QUERIES
from macrofund.plans.dataset import Dataset
from macrofund.plans.models import MODELS

DASHBOARDS = [
    name for name, query in QUERIES.items() if ".dashboards." in query.__module__
]


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return get_physical_plan


def shuffle_keys(plan_text: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan_text)


def test_reports_are_partially_deduplicated_before_the_shuffle(large, sample, plan):
    plan_text = plan(Dataset(large, sample).reports())
    assert re.search(
        r"Exchange hashpartitioning\(cnpj_fundo, dt_comptc.*\n.*GroupLimit.*Partial",
        plan_text,
    )


@pytest.mark.parametrize("name", ["fund_daily", "fund_monthly"])
def test_gold_tables_shuffle_the_silver_reports_once(large, sample, plan, name):
    dataset = Dataset(large, sample)
    silver_df = MODELS["fund_reports"].build(dataset.input("daily_reports"))
    other_inputs = [dataset.model(input_name) for input_name in MODELS[name].inputs[1:]]
    plan_text = plan(MODELS[name].build(silver_df, *other_inputs))
    fund_shuffles = [keys for keys in shuffle_keys(plan_text) if "cnpj_fundo" in keys]
    assert fund_shuffles == ["cnpj_fundo"] * (
        1 + plan_text.count("fund_registry.parquet")
    )


@pytest.mark.parametrize(
    "name",
    ["fund_risk", "max_drawdown", "money_weighted_return", "report_anomaly_scores"],
)
def test_per_fund_transformations_share_one_shuffle(large, sample, plan, name):
    assert shuffle_keys(plan(QUERIES[name](large, sample))) == [
        "cnpj_fundo",
        "cnpj_fundo, dt_comptc",
    ]


def test_headline_query_prunes_columns_and_never_shuffles_daily_rows(
    large, sample, plan
):
    plan_text = plan(QUERIES["share_beating_rate"](large, sample))
    assert (
        "<report_id:bigint,cnpj_fundo:string,dt_comptc:date,vl_quota:decimal(22,8)>"
        in plan_text
    )
    assert not any("dt_comptc" in keys for keys in shuffle_keys(plan_text))


@pytest.mark.parametrize("name", DASHBOARDS)
def test_dashboards_scan_report_values_once_without_python_udfs(
    large, sample, plan, name
):
    plan_text = plan(QUERIES[name](large, sample))
    scans = re.findall(r"FileScan parquet \[(.*?)\].*daily_reports", plan_text)
    if name == "filter_type_and_period":
        scans.remove("cnpj_fundo,dt_comptc")
        assert "GreaterThanOrEqual(dt_comptc,2024-01-01)" in plan_text
        assert "LessThanOrEqual(dt_comptc,2024-12-31)" in plan_text
    assert len(scans) <= 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan_text)
    assert not re.search(r"BroadcastHashJoin \[cnpj_fundo", plan_text)
    assert ("TakeOrderedAndProject" in plan_text) == name.startswith("top_")


def test_currency_conversion_adds_no_shuffle_of_the_reports(large, sample, plan):
    plan_text = plan(QUERIES["fund_values_in_usd"](large, sample))
    assert (
        shuffle_keys(plan_text) == ["cnpj_fundo, dt_comptc"]
        and "NestedLoop" not in plan_text
    )


def test_lookback_filter_is_pushed_down_to_the_scan(large, sample, plan):
    recent_df = (
        Dataset(large, sample)
        .model("fund_reports")
        .filter(col("dt_comptc") >= "2024-12-01")
    )
    assert "GreaterThanOrEqual(dt_comptc,2024-12-01)" in plan(recent_df)


def test_date_filter_prunes_earlier_monthly_partitions(spark, sample):
    files = QUERIES["table_scan"](spark, sample, date(2024, 12, 20)).inputFiles()
    assert {re.search("period=(.*?)/", file)[1] for file in files} == {
        "2024-12-01",
        "2025-01-01",
    }


def test_series_revisions_scans_the_feed_once(large, sample, plan):
    assert (
        plan(QUERIES["series_revisions"](large, sample)).count("series_feed.parquet")
        == 1
    )


def test_monthly_rollup_never_sorts_daily_rows(large, sample, plan):
    plan_text = plan(QUERIES["rollup_fund_monthly"](large, sample))
    post_shuffle_plan = plan_text.partition("Exchange hashpartitioning(cnpj_fundo,")[0]
    assert "HashAggregate" in post_shuffle_plan.rpartition("Sort")[2]
