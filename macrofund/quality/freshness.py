"""Freshness checks for bronze sources."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from macrofund.functions.dates import audit_timestamp
from macrofund.schemas import BENCHMARK_VALUES, LONG


@dataclass(frozen=True)
class FreshnessRule:
    """A source's load timestamp column and its warning and error age thresholds."""

    loaded_at: str
    warn_after: timedelta
    error_after: timedelta


_SERIES_RULE = FreshnessRule("ingested_at", timedelta(days=2), timedelta(days=7))
RULES = {
    **dict.fromkeys(BENCHMARK_VALUES, _SERIES_RULE),
    "fund_registry": FreshnessRule(
        "updated_at", timedelta(hours=26), timedelta(hours=50)
    ),
}


def grade_freshness(
    df: DataFrame, rule: FreshnessRule, as_of: datetime | None
) -> DataFrame:
    """Return one row with the latest load time, its age and a status ('error' if `df` is empty)."""
    age_seconds = (audit_timestamp(as_of) - col("last_loaded_at")).cast(LONG)
    status = (
        when(age_seconds <= rule.warn_after.total_seconds(), "pass")
        .when(age_seconds <= rule.error_after.total_seconds(), "warn")
        .otherwise("error")
    )
    latest_load = df.agg(F.max(rule.loaded_at).alias("last_loaded_at"))
    return latest_load.withColumns({"age_seconds": age_seconds, "status": status})


def check_freshness(
    read_bronze: Callable[[str], DataFrame], as_of: datetime | None = None
) -> DataFrame:
    """Return the freshness status of each source in `RULES` at `as_of` (UTC, defaults to now)."""
    results = [
        grade_freshness(read_bronze(name), rule, as_of).select(
            lit(name).alias("table_name"), "*"
        )
        for name, rule in RULES.items()
    ]
    return reduce(DataFrame.unionByName, results)
