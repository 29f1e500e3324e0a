"""Anomaly detection for daily reports, using per-fund baselines.

Baselines come from percentiles of each fund's history, so they are robust to the outliers being
detected. Scores are robust z-scores, so one threshold works for both money-market and equity
funds. All steps use window functions over a single shuffle by fund.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    get,
    greatest,
    lag,
    last,
    least,
    lit,
    log,
    log1p,
    median,
    percentile,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from macrofund.plans.funds import fund_history_window
from macrofund.schemas import REPORT_KEY

ANOMALY_THRESHOLD = 6.0

# Score assigned to invalid values, such as a negative price.
_INVALID_VALUE_SCORE = 1000.0
# Factors converting a normal variable's median absolute value and 90th percentile to its stddev.
_PER_MEDIAN, _PER_TOP_DECILE = 1.4826, 0.7803
# Minimum standard deviations for log prices, log net assets and log flow sizes.
_PRICE_FLOOR = 0.002
_ASSETS_FLOOR = 0.02
_FLOW_FLOOR = 0.5
_LONG_WEEKEND_DAYS = 5
# A 5x price change between two reports is a level shift, and stays flagged until it reverts.
# Steps of 2x or more count toward the shift, so that a slightly smaller reversal is not missed.
_SLIP, _LARGE_STEP = math.log(5), math.log(2)
# Number of initial reports whose majority determines a fund's reference price scale.
_OPENING_REPORTS = 41


def score_reports(
    reports: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return four scores per report, their maximum, and a `reason` if it exceeds `threshold`.

    - `price_score`: the price has a spike, a jump or a level shift that has not yet reverted.
    - `stale_score`: the price is unchanged for an improbably long run for this fund.
    - `assets_score`: net assets spike or jump by more than price changes and flows explain.
    - `flow_score`: subscriptions or redemptions are far above the fund's baseline.
    """
    inflow = col("captc_dia").cast("double")
    outflow = col("resg_dia").cast("double")
    daily = reports.select(
        *REPORT_KEY,
        col("vl_quota").cast("double").alias("price"),
        col("vl_patrim_liq").cast("double").alias("assets"),
        greatest(inflow, outflow).alias("flow"),
        (least(inflow, outflow) < 0).alias("has_negative_flow"),
    )
    scores = _build_score_columns()
    scored = _with_baselines(_with_price_deviation(_with_signals(daily))).select(
        *REPORT_KEY, *(score.alias(f"{name}_score") for name, score in scores.items())
    )
    max_score = greatest(
        *(
            struct(col(f"{n}_score").alias("score"), lit(n).alias("name"))
            for n in scores
        )
    )
    return scored.withColumns(
        {
            "anomaly_score": max_score["score"],
            "reason": when(max_score["score"] > threshold, max_score["name"]),
        }
    )


def _with_signals(daily: DataFrame) -> DataFrame:
    """Add log-scale differences from neighboring reports; null for non-positive values."""
    history_window = fund_history_window()
    centered_window = history_window.rowsBetween(-2, 2)

    def abs_log_change(name: str) -> Column:
        return F.abs(log(name) - lag(log(name)).over(history_window))

    def rolling_median_deviation(name: str) -> Column:
        sorted_logs = sort_array(collect_list(log(name)).over(centered_window))
        return F.abs(log(name) - get(sorted_logs, (size(sorted_logs) / 2).cast("int")))

    def zero_if_null(value: Column | str) -> Column:
        return coalesce(value, lit(0.0))

    signals = daily.withColumns(
        {
            "price_move": abs_log_change("price"),
            "price_spike": rolling_median_deviation("price"),
            "assets_move": abs_log_change("assets"),
            "assets_spike": rolling_median_deviation("assets"),
            "nearby_flows": log1p(
                try_divide(F.sum("flow").over(centered_window), "assets")
            ),
            "days_passed": datediff("dt_comptc", lag("dt_comptc").over(history_window)),
            "is_repeat": (col("price") == lag("price").over(history_window)).eqNullSafe(
                True
            ),
        }
    )
    # Exclude spike reversals from jumps, and skip long gaps, where flows may be unreported.
    previous_spike = zero_if_null(lag("assets_spike").over(history_window))
    jump = col("assets_move") - zero_if_null("price_move") - previous_spike
    is_consecutive = col("days_passed") <= _LONG_WEEKEND_DAYS
    deviation = greatest("assets_spike", when(is_consecutive, jump))
    return signals.withColumns(
        {
            "unexplained_assets": deviation - zero_if_null("nearby_flows"),
            "price_run": count_if(~col("is_repeat")).over(history_window),
        }
    )


def _with_price_deviation(signals: DataFrame) -> DataFrame:
    """Add the deviation from the expected log price caused by a spike, jump or level shift."""
    history_window = fund_history_window()
    log_price = log("price")
    preceding_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    step, shift = col("step"), col("shift")
    initial_shift = when(col("number") <= _OPENING_REPORTS, shift)
    scale_error = F.abs(
        shift - median(initial_shift).over(Window.partitionBy("cnpj_fundo"))
    )
    cumulative_shift = F.sum(
        when(F.abs(step) >= _LARGE_STEP, step).otherwise(0.0)
    ).over(history_window)
    deviations = (
        signals.withColumn(
            "step", log_price - last(log_price, ignorenulls=True).over(preceding_window)
        )
        .withColumns(
            {"shift": cumulative_shift, "number": row_number().over(history_window)}
        )
        .withColumn(
            "price_off",
            greatest("price_spike", when(scale_error >= _SLIP, scale_error)),
        )
    )
    # Error reversals and catch-up moves after a gap or a stale price do not count as jumps.
    is_jump = (
        (col("price_move") > 2 * lag("price_off").over(history_window))
        & (col("days_passed") <= _LONG_WEEKEND_DAYS)
        & ~lag("is_repeat").over(history_window)
    )
    jump = when(is_jump, col("price_move"))
    return deviations.withColumn("price_departure", greatest("price_off", jump))


def _with_baselines(signals: DataFrame) -> DataFrame:
    fund_window = Window.partitionBy("cnpj_fundo")
    nonzero_move = when(col("price_move") > 0, col("price_move"))
    repeat_count = count_if("is_repeat").over(fund_window)
    return signals.withColumns(
        {
            "usual_price_move": median(nonzero_move).over(fund_window),
            "usual_assets_move": median("assets_move").over(fund_window),
            "usual_flows": percentile(log("flow"), [0.5, 0.9]).over(fund_window),
            "repeat_chance": (repeat_count + 0.5) / (count("*").over(fund_window) + 1),
            "repeats": count_if("is_repeat").over(
                Window.partitionBy("cnpj_fundo", "price_run")
            ),
        }
    )


def _build_score_columns() -> dict[str, Column]:
    def to_z_score(deviation: Column, stddev: Column, min_stddev: float) -> Column:
        score = greatest(deviation / greatest(stddev, lit(min_stddev)), lit(0.0))
        return least(score, lit(_INVALID_VALUE_SCORE))

    flow_p50 = col("usual_flows")[0]
    flow_p90 = col("usual_flows")[1]
    price_stddev = _PER_MEDIAN * col("usual_price_move")
    assets_stddev = _PER_MEDIAN * col("usual_assets_move")
    price_score = to_z_score(col("price_departure"), price_stddev, _PRICE_FLOOR)
    assets_score = to_z_score(col("unexplained_assets"), assets_stddev, _ASSETS_FLOOR)
    flow_score = to_z_score(
        log("flow") - flow_p50, _PER_TOP_DECILE * (flow_p90 - flow_p50), _FLOW_FLOOR
    )
    # Convert the probability of a run of repeated prices to an approximately equivalent z-score.
    stale_score = sqrt(-2 * col("repeats") * log("repeat_chance"))
    return {
        "price": when(col("price") <= 0, _INVALID_VALUE_SCORE).otherwise(price_score),
        "stale": when(col("is_repeat"), stale_score).otherwise(0.0),
        "assets": when(col("assets") <= 0, _INVALID_VALUE_SCORE).otherwise(
            assets_score
        ),
        "flow": when(col("has_negative_flow"), _INVALID_VALUE_SCORE).otherwise(
            flow_score
        ),
    }
