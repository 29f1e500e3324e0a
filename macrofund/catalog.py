"""Catalog of the library's named queries and stored tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from macrofund.analytics import queries as analytics
from macrofund.cleaning import queries as cleaning
from macrofund.dashboards import queries as dashboards
from macrofund.jobs import queries as jobs
from macrofund.jobs.registry import REGISTRY_LOADS
from macrofund.jobs.reports import ARCHIVE_LOADS, REJECTED_REPORT_LINES
from macrofund.learning import queries as learning
from macrofund.plans import queries as plans
from macrofund.plans.models import MODELS
from macrofund.quality import queries as quality
from macrofund.quality.audit import UNREAD_ARCHIVES
from macrofund.sources import queries as sources
from macrofund.storage.warehouse import OBSERVATIONS, REPORTS
from macrofund.storage.year_ranges import REPORTS_BY_RANGE, OUT_OF_RANGE_REPORTS
from macrofund.streaming import queries as streaming
from macrofund.streaming.daily import LIVE_FUND_DAILY, LIVE_REPORTED_MONTHS
from macrofund.streaming.ingest import (
    HOURLY_REJECTS,
    REJECTED_REGISTRY_LINES,
    STREAMED_REGISTRY,
)
from macrofund.streaming.totals import (
    LIVE_FUND_FLOWS,
    LIVE_FUND_MONTHLY,
    LIVE_MANAGER_FLOWS,
)

_MODULES = (
    sources,
    cleaning,
    plans,
    dashboards,
    quality,
    jobs,
    streaming,
    analytics,
    learning,
)

# Each query takes a Spark session and a folder of input tables.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

TABLES = (
    OBSERVATIONS,
    STREAMED_REGISTRY,
    REPORTS,
    REPORTS_BY_RANGE,
    *(model.spec for model in MODELS.values()),
    LIVE_FUND_DAILY,
    LIVE_REPORTED_MONTHS,
    LIVE_FUND_MONTHLY,
    LIVE_FUND_FLOWS,
    LIVE_MANAGER_FLOWS,
    HOURLY_REJECTS,
    ARCHIVE_LOADS,
    UNREAD_ARCHIVES,
    REGISTRY_LOADS,
    REJECTED_REPORT_LINES,
    REJECTED_REGISTRY_LINES,
    OUT_OF_RANGE_REPORTS,
)
