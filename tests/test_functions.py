"""Test column expressions against worked examples and exact arithmetic."""

from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from macrofund.dashboards import filters
from macrofund.dashboards.funds import share_beating_rate
from macrofund.functions import exact, finance
from macrofund.plans import macro
from macrofund.schemas import RETURN_PCT
from tests.builders import make_df
from tests.comparison import to_tuples

PRICES_SCHEMA = "start decimal(22,8), end decimal(22,8)"
SERIES_SCHEMA = "date date, valor decimal(12,6), source_api string"
batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def column(df, expr) -> list:
    return [
        None if value is None else str(value) for (value,) in to_tuples(df.select(expr))
    ]


def make_series_df(spark, *values):
    return make_df(
        spark,
        SERIES_SCHEMA,
        [(f"{2000 + n}-01-01", value) for n, value in enumerate(values)],
    )


def round_half_up(value: Fraction, decimals: int) -> Decimal:
    unscaled = int(abs(value) * 10**decimals + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-decimals)


def test_annual_and_real_rates(spark):
    rates = macro.policy_rate_daily(make_series_df(spark, "0.054266", "0.04", 0))
    assert column(rates, "taxa_anual") == ["14.6499", "10.6033", "0.0000"]
    real_rate = finance.real_rate(col("taxa_anual"), lit(Decimal("4.1428")))
    assert column(rates, real_rate) == ["10.5071", "6.4605", "-4.1428"]


def test_inflation_compounds_over_twelve_rows_and_rounds_half_up(spark):
    constant_df = macro.inflation_monthly(make_series_df(spark, *[1] * 12))
    assert column(constant_df, "acumulado_12m") == [None] * 11 + ["12.6825"]
    tie_df = macro.inflation_monthly(make_series_df(spark, "0.5", "0.01", *[0] * 10))
    assert column(tie_df, "acumulado_12m")[-1] == "0.5101"


def test_returns_and_excess_returns(spark):
    prices = make_df(
        spark, PRICES_SCHEMA, [(10, "10.5"), (0, 10), (None, 1), (3, 3), (-2, 1)]
    )
    return_pct = finance.safe_return(col("start"), col("end"))
    assert column(prices, return_pct) == [
        "5.000000",
        None,
        None,
        "0.000000",
        "-150.000000",
    ]
    assert (
        column(prices, finance.excess_return(return_pct, lit(Decimal("14.6499"))))[0]
        == "3.779175"
    )
    assert (
        column(prices, finance.excess_return(return_pct, lit(Decimal("4.1428"))))[0]
        == "4.654767"
    )


def test_avoids_double_rounding_just_below_a_tie(spark):
    prices = make_df(
        spark,
        PRICES_SCHEMA,
        [("2.00000001", "2.00000002"), (2, "2.00000001"), (2, "1.99999999")],
    )
    return_pct = finance.safe_return(col("start"), col("end"))
    assert column(prices, return_pct) == ["0.000000", "0.000001", "-0.000001"]
    totals = make_df(
        spark,
        "total decimal(32,6), count bigint",
        [(1, 2_000_001), (1, 2_000_000), (None, 0)],
    )
    mean = exact.mean_from_total(col("total"), col("count"), RETURN_PCT)
    assert column(totals, mean) == ["0.000000", "0.000001", None]


@batch_settings
@given(
    st.lists(
        st.tuples(*[st.integers(10**4, 10**15)] * 2, st.sampled_from([1, -1])),
        min_size=40,
    )
)
def test_returns_match_exact_arithmetic_after_rounding(spark, cases):
    pairs = [
        (Decimal(a * sign).scaleb(-8), Decimal(b).scaleb(-8)) for a, b, sign in cases
    ]
    result = make_df(spark, PRICES_SCHEMA, pairs).select(
        finance.safe_return(col("start"), col("end"))
    )
    assert to_tuples(result) == [
        (round_half_up(Fraction(b - a) / Fraction(a) * 100, 6),) for a, b in pairs
    ]


@pytest.mark.parametrize(
    ("model", "values"),
    [
        (macro.policy_rate_daily, [2]),
        (macro.policy_rate_daily, [9000]),
        (macro.inflation_monthly, [-100] + [1] * 11),
        (macro.inflation_monthly, [99] * 12),
        (macro.fx_daily, [0, 5]),
        (macro.fx_daily, ["0.0001", 5]),
    ],
)
def test_invalid_benchmark_values_fail_the_job(spark, model, values):
    with pytest.raises(PySparkException):
        model(make_series_df(spark, *values)).collect()


def test_eligibility_bounds_are_inclusive(spark):
    rows = [
        (5, 1),
        (6, -100),
        (6, 500),
        (6, "500.000001"),
        (6, "-100.000001"),
        (6, None),
    ]
    monthly_df = make_df(
        spark, "meses_com_dados int, rentabilidade_mes_pct decimal(20,6)", rows
    )
    assert to_tuples(filters.filter_plausible(filters.filter_eligible(monthly_df))) == [
        (6, -100),
        (6, 500),
    ]


def test_only_positive_excess_returns_beat_the_policy_rate(spark):
    rows = [("2024-01-01", 6, alpha) for alpha in (1, 0, -1, None)]
    monthly_df = make_df(
        spark, "ano_mes date, meses_com_dados int, alpha_selic decimal(20,6)", rows
    )
    assert column(share_beating_rate(monthly_df), "pct_bateu_selic") == ["33.3"]
