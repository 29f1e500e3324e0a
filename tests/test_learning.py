"""Test fitted models against brute-force results or held-out data."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from macrofund.catalog import QUERIES
from macrofund.learning import anomalies, exposures, forecasts, outperformance
from macrofund.plans.dataset import Dataset
from tests.builders import make_df, input_frame, make_report
from tests.comparison import assert_same_rows, run_reference_sql, to_tuples

SPLIT_DATE = date(2024, 1, 1)


def profiles_by_year(folder) -> dict[int, pd.DataFrame]:
    monthly_df = run_reference_sql(folder, "fund_monthly").to_pandas()
    monthly_df[["year", "month"]] = [
        (start.year, start.month) for start in monthly_df["ano_mes"]
    ]
    monthly_df = monthly_df.astype({"rentabilidade_mes_pct": float})
    valid_df = monthly_df[monthly_df["rentabilidade_mes_pct"].between(-100, 500)]
    pivoted_df = valid_df.pivot(
        index=["year", "cnpj_fundo"], columns="month", values="rentabilidade_mes_pct"
    )
    return {
        year: df.droplevel("year") for year, df in pivoted_df.dropna().groupby("year")
    }


def test_similar_funds_match_brute_force_nearest_neighbours(spark, folder):
    result = QUERIES["similar_funds"](spark, folder).toPandas().sort_values("peer_rank")
    checked_count = 0
    for year, profiles in profiles_by_year(folder).items():
        for fund, profile in profiles.iterrows():
            distances = np.sqrt(((profiles.drop(fund) - profile) ** 2).sum(axis=1))
            peers = result[(result["ano"] == year) & (result["cnpj_fundo"] == fund)]
            assert list(peers["distance"]) == pytest.approx(sorted(distances)[:5])
            assert list(peers["distance"]) == pytest.approx(
                list(distances[peers["peer_cnpj"]])
            )
            assert list(peers["peer_rank"]) == list(range(1, len(peers) + 1))
            checked_count += peers["peer_cnpj"].nunique()
    assert checked_count == len(result) > 0


def test_style_clusters_converge(spark, folder):
    result = QUERIES["fund_style_clusters"](spark, folder).toPandas()
    for year, profiles in profiles_by_year(folder).items():
        demeaned = profiles.sub(profiles.mean(axis=1), axis=0)[
            profiles.nunique(axis=1) > 1
        ]
        normalized = demeaned.div(np.linalg.norm(demeaned, axis=1), axis=0)
        assignments = (
            result[result["ano"] == year].set_index("cnpj_fundo").loc[normalized.index]
        )
        centroids = normalized.groupby(assignments["cluster_id"]).mean()
        assert list(centroids.index) == list(
            range(min(6, len(normalized.drop_duplicates())))
        )
        distances = np.linalg.norm(
            normalized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )
        assigned_distances = distances[
            np.arange(len(normalized)), assignments["cluster_id"]
        ]
        assert list(assignments["distance"]) == pytest.approx(
            list(assigned_distances), abs=1e-9
        )
        assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99
        assert (result["ano"] == year).sum() == len(normalized)


def test_betas_are_recovered_and_null_when_a_factor_is_constant(spark):
    rng = random.Random(1)
    factors = [
        (SPLIT_DATE + timedelta(days=n), rng.randrange(-99, 99), rng.randrange(-9, 9))
        for n in range(130)
    ]
    factors = [
        (day, market, 2 if n < 60 else usd)
        for n, (day, market, usd) in enumerate(factors)
    ]
    rows = [(f"index {n}", day, market) for day, market, _ in factors for n in range(5)]
    rows += [("mixed", day, 1 + market / 2 - 3 * usd) for day, market, usd in factors]
    rows += [("early", day, market) for day, market, _ in factors[:60]]
    rows += [("brief", day, market) for day, market, _ in factors[-59:]]
    daily_df = make_df(
        spark,
        "cnpj_fundo string, dt_comptc date, rentabilidade_diaria_pct decimal(20,6)",
        rows,
    )
    fx_df = make_df(
        spark,
        "date date, variacao_diaria_pct decimal(8,4)",
        [(day, usd) for day, _, usd in factors],
    )
    betas = exposures.factor_betas(daily_df, fx_df).where(
        "cnpj_fundo NOT LIKE 'index%'"
    )
    assert_same_rows(
        betas, [("mixed", 130, 1.0, 0.5, -3.0), ("early", 60, None, None, None)]
    )


def labelled_examples(folder) -> pd.DataFrame:
    monthly_df = (
        run_reference_sql(folder, "fund_monthly")
        .to_pandas()
        .dropna(subset="alpha_selic")
    )
    month_indices = [day.year * 12 + day.month for day in monthly_df["ano_mes"]]
    fund_months = set(zip(monthly_df["cnpj_fundo"], month_indices))
    examples = monthly_df[
        [
            (fund, n - 1) in fund_months
            for fund, n in zip(monthly_df["cnpj_fundo"], month_indices)
        ]
    ]
    return examples.assign(beat=examples["alpha_selic"] > 0)[
        ["cnpj_fundo", "ano_mes", "beat"]
    ]


def test_every_held_out_example_gets_a_probability(spark, folder):
    examples = labelled_examples(folder)
    predictions = QUERIES["predict_beating_rate"](spark, folder).toArrow()
    assert_same_rows(
        predictions.drop_columns("probability"),
        examples[examples["ano_mes"] >= SPLIT_DATE].to_numpy(),
    )
    assert all(
        0 <= probability <= 1 for probability in predictions["probability"].to_pylist()
    )


def test_predictions_beat_the_base_rate_on_held_out_months(spark, sample):
    examples = labelled_examples(sample)
    predictions = QUERIES["predict_beating_rate"](spark, sample).toPandas()
    base_rate = examples[examples["ano_mes"] < SPLIT_DATE]["beat"].mean()
    brier_score = ((predictions["probability"] - predictions["beat"]) ** 2).mean()
    assert brier_score <= 0.95 * ((base_rate - predictions["beat"]) ** 2).mean()


def test_predictions_have_no_leakage_from_current_or_future_months(spark, odd):
    dataset = Dataset(spark, odd)
    monthly_df = dataset.with_benchmarks(dataset.monthly_returns())
    cutoff = date(2024, 6, 1)
    flipped_alpha = col("alpha_selic") * when(col("ano_mes") >= cutoff, -1).otherwise(1)
    baseline, perturbed = (
        outperformance.predict_beating_rate(df, SPLIT_DATE).where(
            col("ano_mes") <= cutoff
        )
        for df in (monthly_df, monthly_df.withColumn("alpha_selic", flipped_alpha))
    )
    assert_same_rows(perturbed.drop("beat"), to_tuples(baseline.drop("beat")))


def test_probability_defaults_to_half_without_training_data(spark):
    rows = [("a", "2024-01-01", 1), ("a", "2024-02-01", -1), ("a", "2024-04-01", 1)]
    monthly_df = make_df(
        spark, "cnpj_fundo string, ano_mes date, alpha_selic decimal(20,6)", rows
    )
    predictions = outperformance.predict_beating_rate(monthly_df, SPLIT_DATE)
    assert to_tuples(predictions) == [("a", date(2024, 2, 1), False, 0.5)]


def inflation_history(folder) -> pd.DataFrame:
    observations = run_reference_sql(folder, "rolling_compound").to_pandas()
    return observations[observations["date"] < SPLIT_DATE].astype({"valor": float})


def test_series_with_enough_history_get_twelve_finite_forecasts(spark, folder):
    counts = inflation_history(folder).groupby("series_code").size()
    actuals = {
        row[:2]: row[2]
        for row in to_tuples(run_reference_sql(folder, "clean_observations"))
    }
    expected_keys = [
        (code, SPLIT_DATE.replace(month=n))
        for code in counts[counts >= 60].index
        for n in range(1, 13)
    ]
    result = QUERIES["forecast_inflation"](spark, folder).toArrow()
    assert_same_rows(
        result.drop_columns("forecast"),
        [(*key, actuals.get(key)) for key in expected_keys],
    )
    assert expected_keys and all(map(math.isfinite, result["forecast"].to_pylist()))


def test_forecasts_beat_the_historical_mean_on_the_held_out_year(spark, sample):
    means = inflation_history(sample).groupby("series_code")["valor"].mean()
    result = QUERIES["forecast_inflation"](spark, sample).toPandas()
    result = result.dropna().astype({"actual": float})
    baseline_mae = (result["series_code"].map(means) - result["actual"]).abs().mean()
    assert (result["forecast"] - result["actual"]).abs().mean() <= 0.9 * baseline_mae


def test_forecasts_have_no_leakage_from_the_forecast_year(spark, odd):
    observations = Dataset(spark, odd).observations()
    full_result, truncated_result = (
        forecasts.forecast_year(df, 2024).drop("actual")
        for df in (observations, observations.where(col("date") < SPLIT_DATE))
    )
    assert_same_rows(full_result, to_tuples(truncated_result))


def test_flags_only_injected_anomalies_with_the_correct_reason(spark):
    rng = random.Random(3)
    rows, expected = [], {}
    for fund, volatility in (("calm", 0.0002), ("mixed", 0.005), ("wild", 0.03)):
        price, assets, reports = 10.0, 1e7, []
        for n in range(300):
            growth = math.exp(rng.gauss(0.0004, volatility))
            inflow = rng.lognormvariate(9, 0.7)
            price = price * growth
            assets = assets * growth * (0.6 if n == 200 else 1) + inflow
            amounts = {
                "vl_patrim_liq": f"{assets:.2f}",
                "captc_dia": f"{inflow:.2f}",
                "resg_dia": 0,
            }
            reports.append(
                make_report(
                    fund, SPLIT_DATE + timedelta(days=n), f"{price:.8f}", **amounts
                )
            )
        injected_anomalies = {
            0: ("price", {"vl_quota": "0.01"}),
            40: ("price", {"vl_quota": 10_000}),
            60: ("price", {"vl_quota": -1}),
            80: ("assets", {"vl_patrim_liq": 9 * 10**7}),
            100: ("assets", {"vl_patrim_liq": 0}),
            120: ("flow", {"resg_dia": 5 * 10**6}),
            200: ("assets", {}),
            **dict.fromkeys(
                range(141, 146), ("stale", {"vl_quota": reports[140]["vl_quota"]})
            ),
        }
        for n, (reason, overrides) in injected_anomalies.items():
            reports[n] |= overrides
            expected[fund, reports[n]["dt_comptc"]] = reason
        rows += reports
    rows += [
        make_report("constant", SPLIT_DATE + timedelta(days=n), 1) for n in range(100)
    ]
    rows += [make_report("blank", SPLIT_DATE)]

    scores = anomalies.score_reports(
        input_frame(spark, "daily_reports", rows)
    ).collect()
    flagged = {
        (row.cnpj_fundo, row.dt_comptc): row.reason for row in scores if row.reason
    }
    assert flagged == expected
    assert len(scores) == len(rows) and all(row.anomaly_score >= 0 for row in scores)


def test_price_scale_errors_are_flagged_for_their_full_duration(spark):
    scale_errors = {
        "three days": (1000, range(100, 103)),
        "ten days": (0.001, range(100, 110)),
        "for good": (1000, range(100, 300)),
        "last two days": (1000, range(298, 300)),
        "first ten days": (10, range(10)),
        "twice": (100, [*range(50, 60), *range(200, 205)]),
        "clean": (1, []),
    }
    rng, rows = random.Random(4), []
    for fund, (factor, affected_days) in {
        **scale_errors,
        "doubled": (2, range(100, 300)),
    }.items():
        price = 10.0
        for n in range(300):
            price *= math.exp(rng.gauss(0.0004, 0.01))
            reported_price = price * factor if n in affected_days else price
            rows.append(
                make_report(
                    fund, SPLIT_DATE + timedelta(days=n), f"{reported_price:.8f}"
                )
            )

    scores = anomalies.score_reports(
        input_frame(spark, "daily_reports", rows)
    ).collect()
    flagged = {
        (r.cnpj_fundo, (r.dt_comptc - SPLIT_DATE).days): r.reason
        for r in scores
        if r.reason
    }
    expected = [
        (fund, n)
        for fund, (_, affected_days) in scale_errors.items()
        for n in affected_days
    ]
    assert flagged == dict.fromkeys([*expected, ("doubled", 100)], "price")


def test_every_report_gets_a_finite_anomaly_score(spark, folder):
    scores = QUERIES["report_anomaly_scores"](spark, folder).toPandas()
    assert len(scores) == len(run_reference_sql(folder, "fund_reports"))
    assert np.isfinite(scores.filter(like="_score").to_numpy()).all()
    assert 0 < scores["reason"].notna().mean() < 0.05
