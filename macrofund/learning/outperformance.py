"""Predict whether a fund will beat the policy rate in the next month."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    dayofmonth,
    greatest,
    last_day,
    least,
    lit,
    log,
    weekday,
)

from macrofund.dashboards.funds import beats_rate
from macrofund.plans.funds import fund_history_window, previous_month_value
from macrofund.schemas import FUND_MONTH_KEY
from macrofund.storage.scratch import materialize

# Historical excess returns are clipped to plus or minus this many percentage points.
_ALPHA_CAP = 10.0
# Added to each fund's volatility so that features stay finite when it is zero.
_VOLATILITY_FLOOR = 0.05
_MEAN_WEEKDAYS = 365.25 * 5 / 7 / 12
_RIDGE_PENALTY = 1e-3


def build_labeled_examples(monthly: DataFrame) -> DataFrame:
    """Build the `beat` label and `features` for fund-months with current and prior-month alpha.

    Features use only the fund's earlier months and the calendar:

    - the historical log-odds of beating the policy rate;
    - the mean excess return, scaled by volatility (the mean absolute excess return);
    - the month's weekdays above average, scaled by volatility, because low-volatility funds accrue
      daily while the benchmark is a flat twelfth of the annual rate.
    """
    preceding_window = fund_history_window("ano_mes").rowsBetween(
        Window.unboundedPreceding, -1
    )
    raw_alpha = col("alpha_selic").cast("double")
    alpha = greatest(least(raw_alpha, lit(_ALPHA_CAP)), lit(-_ALPHA_CAP))
    total = count("*").over(preceding_window)
    positives = count_if(beats_rate()).over(preceding_window)
    volatility = avg(F.abs(alpha)).over(preceding_window) + _VOLATILITY_FLOOR
    features = array(
        log((positives + 1) / (total - positives + 1)),
        avg(alpha).over(preceding_window) / volatility,
        (_count_weekdays(col("ano_mes")) - _MEAN_WEEKDAYS) / volatility,
    )
    has_previous_month = previous_month_value("alpha_selic").isNotNull()
    return (
        monthly.dropna(subset="alpha_selic")
        .withColumns({"follows": has_previous_month, "features": features})
        .filter("follows")
        .select(*FUND_MONTH_KEY, beats_rate().alias("beat"), "features")
    )


def predict_beating_rate(monthly: DataFrame, split_date: date) -> DataFrame:
    """Train a logistic regression on the examples before `split_date` and score the rest."""
    examples = materialize(build_labeled_examples(monthly), "cases").withColumns(
        {"features": array_to_vector("features"), "label": col("beat").cast("double")}
    )
    train = examples.filter(col("ano_mes") < split_date)
    test = examples.filter(col("ano_mes") >= split_date)
    total, positives = train.agg(count("*"), count_if("beat")).first()
    if positives in (0, total):
        # Fitting needs both classes. Use the Laplace-smoothed base rate (0.5 with no examples).
        probability = lit((positives + 1) / (total + 2))
    else:
        test = (
            LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4)
            .fit(train)
            .transform(test)
        )
        probability = vector_to_array("probability")[1]
    return test.select(*FUND_MONTH_KEY, "beat", probability.alias("probability"))


def _count_weekdays(month: Column) -> Column:
    """Count a month's weekdays: 20 in the first four weeks, plus any among days 29 to 31."""
    num_days = dayofmonth(last_day(month))
    first_weekday = weekday(month)
    return 20 + sum(
        ((num_days > 28 + n) & ((first_weekday + n) % 7 < 5)).cast("int")
        for n in range(3)
    )
