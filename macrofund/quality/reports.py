"""Data-quality audits of the daily reports.

`raw_reports` holds reports as delivered, including duplicates. `reports` is deduplicated to one
row per fund and date.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
)

from macrofund.functions.dates import month_start
from macrofund.functions.finance import net_flow
from macrofund.operators.timeseries import date_ordered_window, join_as_of
from macrofund.plans.funds import (
    first_loaded,
    fund_history_window,
    is_active,
    build_reported_day_bitmaps,
)
from macrofund.schemas import DATE, REPORT_KEY, REPORT_VALUES
from macrofund.storage.merges import LOOKBACK_DAYS
from macrofund.storage.scratch import materialize
from macrofund.storage.year_ranges import FIRST_DAY, LAST_DAY

log = logging.getLogger(__name__)


def count_missing_values(raw_reports: DataFrame) -> DataFrame:
    """Count nulls and affected funds per month and column, after deduplicating the reports."""
    # Reduce each value to a null flag to keep the deduplication shuffle small.
    null_flags = [col(name).isNull().alias(name) for name in REPORT_VALUES]
    # Complete reports share a null fund key, so each task pre-aggregates them to one row per month.
    failing_fund = when(greatest(*REPORT_VALUES), col("cnpj_fundo"))
    null_counts = [count_if(name).alias(name) for name in REPORT_VALUES]
    fund_months = (
        first_loaded(raw_reports.select("report_id", *REPORT_KEY, *null_flags))
        .groupBy(
            failing_fund.alias("cnpj_fundo"), month_start("dt_comptc").alias("ano_mes")
        )
        .agg(F.count("*").alias("reports"), *null_counts)
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            F.sum("reports").alias("reports"),
            F.sum(name).alias("failures"),
            count_if(col(name) > 0).alias("funds"),
        )
        for name in REPORT_VALUES
    ]
    monthly_stats = fund_months.groupBy("ano_mes").agg(
        array(*column_stats).alias("per_column")
    )
    return monthly_stats.select("ano_mes", inline("per_column"))


def find_duplicate_reports(raw_reports: DataFrame) -> DataFrame:
    """Return duplicate (fund, date) keys with their row, delivery and distinct version counts.

    Duplicates are first found by key alone, so values are compared only for those keys. Rows with
    the same `report_id` are exact copies, so each delivery belongs to exactly one version.
    """
    duplicate_keys = materialize(
        raw_reports.groupBy(*REPORT_KEY).count().filter("count > 1"), "repeated"
    )
    versions = (
        raw_reports.join(duplicate_keys, list(REPORT_KEY), "left_semi")
        .groupBy(struct(*REPORT_KEY, *REPORT_VALUES).alias("version"))
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("report_id").alias("deliveries"),
            F.min("report_id").alias("first_id"),
        )
    )
    return versions.groupBy("version.cnpj_fundo", "version.dt_comptc").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("versions"),
        F.min("first_id").alias("kept_report_id"),
    )


def find_unlisted_funds(raw_reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Return funds that file reports despite being 'unregistered' or 'inactive'."""
    reporting_funds = (
        build_reported_day_bitmaps(raw_reports)
        .groupBy("cnpj_fundo")
        .agg(
            F.sum(bit_count("days")).alias("reports"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    registered_funds = registry.select(
        "cnpj_fundo", "sit", lit(True).alias("is_registered")
    )
    reason = when(col("is_registered"), "inactive").otherwise("unregistered")
    return (
        reporting_funds.join(registered_funds, "cnpj_fundo", "left")
        .filter(~is_active().eqNullSafe(True))
        .select(
            "cnpj_fundo",
            reason.alias("reason"),
            "sit",
            "reports",
            "first_date",
            "last_date",
        )
    )


def find_reporting_gaps(raw_reports: DataFrame, business_days: DataFrame) -> DataFrame:
    """Return each fund's consecutive report dates that have business days strictly between them.

    Gap length is a difference of business-day indexes, which avoids exploding gaps into daily rows.
    """
    report_dates = (
        build_reported_day_bitmaps(raw_reports)
        .repartition("cnpj_fundo")
        .withColumn("offset", explode(sequence(lit(0), lit(30))))
        .filter(bit_get("days", "offset") == 1)
        .select("cnpj_fundo", date_add("ano_mes", "offset").alias("dt_comptc"))
    )
    indexed_days = business_days.select(
        "date", row_number().over(date_ordered_window()).alias("number")
    )
    day_index = coalesce("number", lit(0))
    prior_day_index = day_index - col("date").eqNullSafe(col("dt_comptc")).cast("int")
    report_pairs = join_as_of(report_dates, "dt_comptc", indexed_days).select(
        "cnpj_fundo",
        lag("dt_comptc").over(fund_history_window()).alias("last_report"),
        col("dt_comptc").alias("next_report"),
        (prior_day_index - lag(day_index).over(fund_history_window())).alias(
            "missed_days"
        ),
    )
    return report_pairs.filter(col("missed_days") > 0)


def summarize_late_arrivals(
    reports: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Summarize arrival lag by month and count the reports that the lookback window would miss.

    A report is missed if one dated more than `lookback_days` later was loaded before it. Lags are
    whole days, so the exact median comes from a histogram whose size is bounded by the date range.
    """
    load_counts = materialize(
        reports.groupBy("dt_comptc", "ingested_at").count(), "loads"
    )
    beyond_lookback_window = Window.orderBy(unix_date("dt_comptc").desc()).rangeBetween(
        Window.unboundedPreceding, -lookback_days - 1
    )
    load_cutoffs = (
        load_counts.groupBy("dt_comptc")
        .agg(F.min("ingested_at").alias("first_load"))
        .select(
            "dt_comptc",
            F.min("first_load").over(beyond_lookback_window).alias("overtaken_at"),
        )
    )
    missed_count = when(
        col("overtaken_at") < col("ingested_at"), col("count")
    ).otherwise(0)
    lag_histogram = (
        load_counts.join(broadcast(load_cutoffs), "dt_comptc")
        .groupBy(
            month_start("dt_comptc").alias("ano_mes"),
            datediff(col("ingested_at").cast(DATE), "dt_comptc").alias("lag"),
        )
        .agg(F.sum("count").alias("reports"), F.sum(missed_count).alias("missed"))
    )
    month_window = Window.partitionBy("ano_mes")
    reaches_median = 2 * F.sum("reports").over(month_window.orderBy("lag")) >= F.sum(
        "reports"
    ).over(month_window)
    return (
        lag_histogram.withColumn("reaches_half", reaches_median)
        .groupBy("ano_mes")
        .agg(
            F.sum("reports").alias("reports"),
            F.min(when(col("reaches_half"), col("lag"))).alias("median_lag_days"),
            F.max("lag").alias("max_lag_days"),
            F.sum("missed").alias("beyond_lookback"),
        )
    )


def find_suspect_dates(
    reports: DataFrame, today: date, *label_columns: str
) -> DataFrame:
    """Return bronze reports with suspect dates, with any `label_columns` first in the output.

    `problem` is the first match of 'no_partition' (outside the supported years), 'future' (after
    the load date) and 'weekend'. `freezes_silver` flags reports that push the lookback cutoff past
    `today`, which stops current reports from being merged. Their count is logged as a warning.
    """
    report_date = col("dt_comptc")
    problem = (
        when(~report_date.between(FIRST_DAY, LAST_DAY), "no_partition")
        .when(report_date > col("ingested_at").cast(DATE), "future")
        .when(weekday(report_date) >= 5, "weekend")
    )
    freezes_silver = (report_date > today + timedelta(LOOKBACK_DAYS)).alias(
        "freezes_silver"
    )
    flagged = reports.select(
        *label_columns,
        *REPORT_KEY,
        problem.alias("problem"),
        freezes_silver,
        "source_url",
    )
    suspect_reports = materialize(
        flagged.filter("problem IS NOT NULL OR freezes_silver"), "dates"
    )
    count, max_date = (
        suspect_reports.filter("freezes_silver")
        .agg(F.count("*"), F.max(report_date))
        .first()
    )
    if count:
        log.warning(
            "%d reports, dated up to %s, would freeze silver on %s",
            count,
            max_date,
            today,
        )
    return suspect_reports.dropna(subset="problem")


def find_unreconciled_assets(reports: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return reports whose net assets do not reconcile with prior net assets, price and flows.

    `tolerance` is the allowed discrepancy as a fraction of the previous net assets.
    """
    amounts = reports.select(
        *REPORT_KEY,
        col("vl_quota").cast("double").alias("price"),
        col("vl_patrim_liq").cast("double").alias("assets"),
        (col("vl_patrim_liq") - net_flow()).cast("double").alias("assets_before_flows"),
    )
    report_pairs = amounts.withColumns(
        {
            "previous_date": lag("dt_comptc").over(fund_history_window()),
            "previous_price": lag("price").over(fund_history_window()),
            "previous_assets": lag("assets").over(fund_history_window()),
        }
    )
    expected_assets = try_divide(
        col("previous_assets") * col("price"), "previous_price"
    )
    return (
        report_pairs.filter("price > 0 AND previous_price > 0 AND previous_assets > 0")
        .withColumn("unexplained", col("assets_before_flows") - expected_assets)
        .filter(F.abs("unexplained") > tolerance * col("previous_assets"))
        .select(*REPORT_KEY, "previous_date", "unexplained")
    )
