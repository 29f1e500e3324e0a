"""Data test suite for the silver and gold tables."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from macrofund.plans.funds import ACTIVE_STATUSES
from macrofund.quality import checks
from macrofund.schemas import DATE, TEXT

# Columns that must not be null, in addition to every table's `transformed_at`.
NOT_NULL = {
    "policy_rate_daily": ("date", "taxa_diaria", "taxa_anual", "source_api"),
    "inflation_monthly": ("date", "variacao_mensal", "source_api"),
    "fx_daily": ("date", "taxa_cambio", "source_api"),
    "macro_monthly": (
        "date",
        "taxa_anual",
        "acumulado_12m",
        "selic_real",
        "ptax_media",
    ),
    "macro_daily": ("date", "taxa_anual", "taxa_cambio", "acumulado_12m", "selic_real"),
    "active_funds": ("cnpj_fundo", "tp_fundo", "denom_social", "sit"),
    "fund_reports": ("cnpj_fundo", "dt_comptc"),
    "fund_daily": ("cnpj_fundo", "dt_comptc"),
    "fund_monthly": ("cnpj_fundo", "ano_mes", "meses_com_dados"),
}
UNIQUE = {
    "policy_rate_daily": "date",
    "inflation_monthly": "date",
    "fx_daily": "date",
    "macro_monthly": "date",
    "macro_daily": "date",
    "active_funds": "cnpj_fundo",
}
# Accepted values and failure severity by registry column.
ACCEPTED_VALUES = {
    "sit": (ACTIVE_STATUSES, "error"),
    "fundo_exclusivo": (("S", "N"), "warn"),
}
# Tables whose funds should be active. Closed funds keep their history, so this only warns.
ACTIVE_FUND_TABLES = ("fund_reports", "fund_daily")


def run_data_tests(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return one result row per declared test, loading tables by name with `read_table`.

    All tests are unioned into one plan, so they run in parallel and none blocks another.
    """
    tables = {name: read_table(name) for name in NOT_NULL}
    funds = tables["active_funds"]
    results = []
    for name, required_columns in NOT_NULL.items():
        null_counts = checks.count_nulls(
            tables[name], [*required_columns, "transformed_at"]
        )
        results.append(_grade_check(null_counts, name, "not_null", "error"))
    for name, column in UNIQUE.items():
        duplicates = checks.find_duplicate_values(tables[name], column)
        results.append(
            _grade_check(
                _count_failing_values(duplicates, column), name, "unique", "error"
            )
        )
    for column, (accepted, severity) in ACCEPTED_VALUES.items():
        invalid_counts = _count_failing_values(
            checks.find_unaccepted_values(funds, column, accepted), column
        )
        results.append(
            _grade_check(invalid_counts, "active_funds", "accepted_values", severity)
        )
    for name in ACTIVE_FUND_TABLES:
        orphans = checks.find_orphaned_values(tables[name], "cnpj_fundo", funds)
        results.append(
            _grade_check(
                _count_failing_rows(orphans, "cnpj_fundo"),
                name,
                "relationships",
                "warn",
            )
        )
    return reduce(DataFrame.unionByName, results)


def find_failing_rows(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return the failing rows of every declared test, each with its fund, date and `value`."""
    tables = {name: read_table(name) for name in NOT_NULL}
    funds = tables["active_funds"]
    failures = []
    for name, required_columns in NOT_NULL.items():
        null_columns = [
            when(col(c).isNull(), c) for c in (*required_columns, "transformed_at")
        ]
        failing_rows = tables[name].withColumn(
            "tested", explode(array_compact(array(*null_columns)))
        )
        failures.append(
            _format_failures(
                failing_rows, name, col("tested"), lit(None), "not_null", "error"
            )
        )
    for name, column in UNIQUE.items():
        duplicates = checks.find_duplicate_values(
            tables[name], column
        ).withColumnRenamed("value", column)
        failing_rows = tables[name].join(duplicates, column, "left_semi")
        failures.append(
            _format_failures(
                failing_rows, name, lit(column), col(column), "unique", "error"
            )
        )
    for column, (accepted, severity) in ACCEPTED_VALUES.items():
        failing_rows = funds.filter(~col(column).isin(*accepted))
        name_and_value = (lit(column), col(column))
        failures.append(
            _format_failures(
                failing_rows,
                "active_funds",
                *name_and_value,
                "accepted_values",
                severity
            )
        )
    for name in ACTIVE_FUND_TABLES:
        failing_rows = (
            tables[name]
            .dropna(subset="cnpj_fundo")
            .join(funds, "cnpj_fundo", "left_anti")
        )
        name_and_value = lit("cnpj_fundo"), col("cnpj_fundo")
        failures.append(
            _format_failures(
                failing_rows, name, *name_and_value, "relationships", "warn"
            )
        )
    return reduce(DataFrame.unionByName, failures)


def find_unaccepted_registry_values(registry: DataFrame) -> DataFrame:
    """Return registry values that are not in `ACCEPTED_VALUES`, with a fund count for each."""
    violations = [
        checks.find_unaccepted_values(registry, column, accepted).select(
            lit(column).alias("column_name"),
            "value",
            lit(severity).alias("severity"),
            col("count").alias("funds"),
        )
        for column, (accepted, severity) in ACCEPTED_VALUES.items()
    ]
    return reduce(DataFrame.unionByName, violations)


def _format_failures(
    df: DataFrame,
    table_name: str,
    column: Column,
    value: Column,
    check_name: str,
    severity: str,
) -> DataFrame:
    def get_first_existing_column(*names: str) -> Column:
        return next((col(name) for name in names if name in df.columns), lit(None))

    return df.select(
        lit(table_name).alias("table_name"),
        column.alias("column_name"),
        lit(check_name).alias("check_name"),
        lit(severity).alias("severity"),
        get_first_existing_column("cnpj_fundo").cast(TEXT).alias("cnpj_fundo"),
        get_first_existing_column("date", "dt_comptc", "ano_mes")
        .cast(DATE)
        .alias("row_date"),
        value.cast(TEXT).alias("value"),
    )


def _count_failing_values(violations: DataFrame, column: str) -> DataFrame:
    return violations.agg(lit(column).alias("column_name"), count("*").alias("count"))


def _count_failing_rows(violations: DataFrame, column: str) -> DataFrame:
    total = coalesce(F.sum("count"), lit(0))
    return violations.agg(lit(column).alias("column_name"), total.alias("count"))


def _grade_check(
    counts: DataFrame, table_name: str, check_name: str, severity: str
) -> DataFrame:
    return counts.select(
        lit(table_name).alias("table_name"),
        "column_name",
        lit(check_name).alias("check_name"),
        lit(severity).alias("severity"),
        col("count").alias("failures"),
        when(col("count") == 0, "pass").otherwise(severity).alias("status"),
    )
