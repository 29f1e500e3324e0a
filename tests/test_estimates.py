"""Test that sketches and solvers match brute-force results within their stated error bounds."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, make_date, when

from macrofund.analytics import returns, sketches
from macrofund.catalog import QUERIES
from tests.builders import make_df, input_frame, make_report
from tests.comparison import run_reference_sql, to_tuples


def read_raw_reports(input_dir):
    reports_pdf = pd.read_parquet(f"{input_dir}/daily_reports.parquet")
    report_dates = reports_pdf["dt_comptc"]
    return reports_pdf.assign(
        year=[d.year for d in report_dates],
        month=[d.year * 12 + d.month for d in report_dates],
    )


def test_fund_counts_are_exact_at_low_cardinality(spark, folder):
    reports_pdf = read_raw_reports(folder).fillna({"tp_fundo": "<none>"})
    rows = to_tuples(
        QUERIES["approx_fund_counts"](spark, folder).fillna({"tp_fundo": "<none>"})
    )
    assert len(rows) == reports_pdf.groupby(["tp_fundo", "month"]).ngroups
    for fund_type, month_start, month_funds, trailing_funds in rows:
        fund_type_pdf = reports_pdf[reports_pdf["tp_fundo"] == fund_type]
        months_ago = month_start.year * 12 + month_start.month - fund_type_pdf["month"]
        assert month_funds == fund_type_pdf[months_ago == 0]["cnpj_fundo"].nunique()
        assert (
            trailing_funds
            == fund_type_pdf[months_ago.between(0, 11)]["cnpj_fundo"].nunique()
        )


def test_high_cardinality_fund_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    reports_df = spark.range(300_000).select(
        lit("FI").alias("tp_fundo"),
        col("id").cast("string").alias("cnpj_fundo"),
        make_date(lit(2024), (col("id") % 3 + 1).cast("int"), lit(1)).alias(
            "dt_comptc"
        ),
    )
    estimates = sorted(to_tuples(sketches.estimate_fund_counts(reports_df)))
    for month_count, (_, _, month_funds, trailing_funds) in enumerate(estimates, 1):
        assert month_funds == pytest.approx(100_000, rel=0.05)
        assert trailing_funds == pytest.approx(100_000 * month_count, rel=0.05)
    for repartitioned_df in (
        reports_df.union(reports_df.sample(0.5, 1)).repartition(5),
        reports_df.coalesce(1),
    ):
        assert (
            sorted(to_tuples(sketches.estimate_fund_counts(repartitioned_df)))
            == estimates
        )


def test_return_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    daily_pdf = (
        run_reference_sql(folder, "fund_daily")
        .to_pandas()
        .dropna(subset="rentabilidade_diaria_pct")
    )
    monthly_groups = daily_pdf.groupby(
        [day.replace(day=1) for day in daily_pdf["dt_comptc"]]
    )
    rows = to_tuples(QUERIES["approx_return_quantiles"](spark, folder))
    assert len(rows) == monthly_groups.ngroups
    for month, count, *quantiles in rows:
        values = list(monthly_groups.get_group(month)["rentabilidade_diaria_pct"])
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, estimate in zip(sketches.QUANTILES.values(), quantiles):
            min_rank = sum(v < estimate for v in values) + 1
            max_rank = sum(v <= estimate for v in values)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_quantiles_preserve_decimals_beyond_double_precision(spark):
    high_precision_value = Decimal("33333333333233.333333")
    rows = [
        ("2024-01-02", 1),
        ("2024-01-03", high_precision_value),
        ("2024-02-01", 2),
        ("2024-03-01", None),
    ]
    daily_df = make_df(
        spark, "dt_comptc date, rentabilidade_diaria_pct decimal(20,6)", rows
    )
    result_df = sketches.estimate_return_quantiles(daily_df).select(
        "return_count", "p01", "p99"
    )
    assert sorted(to_tuples(result_df)) == [(1, 2, 2), (2, 1, high_precision_value)]


def test_finds_reporters_above_frequency_threshold(spark, folder):
    reports_pdf = read_raw_reports(folder)
    counts = reports_pdf.groupby(["year", "cnpj_fundo"]).size()
    totals = reports_pdf.groupby("year").size()
    rows = to_tuples(QUERIES["frequent_reporters"](spark, folder))
    frequencies = counts.div(totals, level="year")
    heavy_hitters = {row[:2] for row in rows}
    assert (
        set(frequencies[frequencies > 0.02].index)
        <= heavy_hitters
        <= set(frequencies[frequencies >= 0.01].index)
    )
    for year, fund, estimate, year_rows in rows:
        assert (
            year_rows == totals[year]
            and abs(estimate - counts[year, fund]) <= 0.005 * year_rows
        )


def test_finds_frequent_reporter_when_cardinality_exceeds_sketch_capacity(spark):
    fund_id_col = when(col("id") % 40 == 0, "flood").otherwise(col("id").cast("string"))
    reports_df = spark.range(400_000).select(
        fund_id_col.alias("cnpj_fundo"), lit("2024-01-02").alias("dt_comptc")
    )
    [(_, heavy_hitter, estimate, _)] = to_tuples(
        sketches.frequent_reporters(reports_df)
    )
    assert heavy_hitter == "flood" and abs(estimate - 10_000) <= 400


def test_money_weighted_growth_solves_irr_equation(spark, folder):
    reports_pdf = (
        run_reference_sql(folder, "fund_reports").to_pandas().sort_values("dt_comptc")
    )
    reports_pdf = reports_pdf.astype(
        {"vl_patrim_liq": float, "captacao_liquida": float}
    )
    results = {
        row[:2]: row[2:]
        for row in to_tuples(QUERIES["money_weighted_return"](spark, folder))
    }
    for key, fund_year_pdf in reports_pdf.groupby(
        ["cnpj_fundo", reports_pdf["dt_comptc"].map(lambda day: day.year)]
    ):
        positive_assets = fund_year_pdf[fund_year_pdf["vl_patrim_liq"] > 0].set_index(
            "dt_comptc"
        )["vl_patrim_liq"]
        if (
            positive_assets.empty
            or (positive_assets.index[-1] - positive_assets.index[0]).days < 30
        ):
            continue
        start_date, end_date, growth_factor = results.pop(key)
        assert (start_date, end_date) == (
            positive_assets.index[0],
            positive_assets.index[-1],
        )
        net_flows = fund_year_pdf.set_index("dt_comptc")["captacao_liquida"].dropna()
        net_flows = net_flows[
            (net_flows.index > start_date) & (net_flows.index <= end_date)
        ]
        cash_flows = np.array(
            [positive_assets[start_date], *net_flows, -positive_assets[end_date]]
        )
        years_to_end = np.array(
            [
                (end_date - day).days / 365
                for day in (start_date, *net_flows.index, end_date)
            ]
        )
        if cash_flows @ 0.01**years_to_end < 0 < cash_flows @ 10.0**years_to_end:
            assert (
                abs(cash_flows @ growth_factor**years_to_end)
                <= 1e-9 * np.abs(cash_flows).sum()
            )
        else:
            assert growth_factor is None
    assert not results


def test_money_weighted_growth_without_interim_cash_flows(spark):
    def make_period_reports(
        fund, opening_assets, closing_assets, end_date="2024-12-31"
    ):
        return [
            make_report(fund, "2024-01-01", vl_patrim_liq=opening_assets),
            make_report(fund, end_date, vl_patrim_liq=closing_assets),
        ]

    rows = (
        make_period_reports("up", 100, 108)
        + make_period_reports("wild", 1, 11)
        + make_period_reports("brief", 1, 2, end_date="2024-01-30")
    )
    result_df = returns.money_weighted_returns(
        input_frame(spark, "daily_reports", rows)
    )
    assert {row[0]: row[-1] for row in to_tuples(result_df)} == {
        "up": pytest.approx(1.08),
        "wild": None,
    }
