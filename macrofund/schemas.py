"""Column names and types for the source data and stored tables.

Column names match the publishers' files; see docs/data.md for a glossary.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
MONEY = DecimalType(22, 6)
PRICE = DecimalType(22, 8)
RETURN_PCT = DecimalType(20, 6)
MACRO_FIGURE = DecimalType(8, 4)
FEE_PCT = DecimalType(10, 4)
OBSERVATION = DecimalType(12, 6)
DAILY_RATE = DecimalType(10, 6)
MONTHLY_INFLATION = DecimalType(6, 4)
EXCHANGE_RATE = DecimalType(10, 4)
MEAN_HOLDERS = DecimalType(10, 2)

REPORT_KEY = ("cnpj_fundo", "dt_comptc")
FUND_MONTH_KEY = ("cnpj_fundo", "ano_mes")
OBSERVATION_KEY = ("series_code", "date")


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


def as_string_fields(names: Iterable[str]) -> dict[str, DataType]:
    """Map each field name to the string type, for raw data that has not been cast yet."""
    return dict.fromkeys(names, TEXT)


# The nine fields of a daily fund report, and the maximum lengths of its string fields.
REPORT_FIELDS = {
    "tp_fundo": TEXT,
    "cnpj_fundo": TEXT,
    "dt_comptc": DATE,
    "vl_total": MONEY,
    "vl_quota": PRICE,
    "vl_patrim_liq": MONEY,
    "captc_dia": MONEY,
    "resg_dia": MONEY,
    "nr_cotst": INT,
}
REPORT_TEXT_LIMITS = {"tp_fundo": 50, "cnpj_fundo": 18}
REPORT_VALUES = tuple(name for name in REPORT_FIELDS if name not in REPORT_KEY)

# The 41 fields of the fund registry, and maximum string lengths where they apply.
REGISTRY_FIELDS = {
    "cnpj_fundo": TEXT,
    "tp_fundo": TEXT,
    "denom_social": TEXT,
    "cd_cvm": TEXT,
    "dt_reg": DATE,
    "dt_const": DATE,
    "dt_cancel": DATE,
    "dt_ini_ativ": DATE,
    "dt_fim_ativ": DATE,
    "sit": TEXT,
    "dt_ini_sit": DATE,
    "dt_ini_exerc": DATE,
    "dt_fim_exerc": DATE,
    "classe": TEXT,
    "classe_anbima": TEXT,
    "rentab_fundo": TEXT,
    "publico_alvo": TEXT,
    "condom": TEXT,
    "fundo_cotas": TEXT,
    "fundo_exclusivo": TEXT,
    "trib_lprazo": TEXT,
    "entid_invest": TEXT,
    "invest_cempr_exter": TEXT,
    "taxa_perfm": FEE_PCT,
    "inf_taxa_perfm": TEXT,
    "taxa_adm": FEE_PCT,
    "inf_taxa_adm": TEXT,
    "vl_patrim_liq": MONEY,
    "dt_patrim_liq": DATE,
    "cnpj_admin": TEXT,
    "admin": TEXT,
    "diretor": TEXT,
    "pf_pj_gestor": TEXT,
    "cpf_cnpj_gestor": TEXT,
    "gestor": TEXT,
    "cnpj_auditor": TEXT,
    "auditor": TEXT,
    "cnpj_custodiante": TEXT,
    "custodiante": TEXT,
    "cnpj_controlador": TEXT,
    "controlador": TEXT,
}
REGISTRY_TEXT_LIMITS = {
    "cnpj_fundo": 18,
    "tp_fundo": 100,
    "cd_cvm": 20,
    "sit": 80,
    "classe": 100,
    "classe_anbima": 100,
    "condom": 20,
    "fundo_cotas": 1,
    "fundo_exclusivo": 1,
    "trib_lprazo": 1,
    "entid_invest": 1,
    "invest_cempr_exter": 1,
    "cnpj_admin": 18,
    "pf_pj_gestor": 2,
    "cpf_cnpj_gestor": 18,
    "cnpj_auditor": 18,
    "cnpj_custodiante": 18,
    "cnpj_controlador": 18,
}

# Catalog rows for the benchmark series: central bank code, name, kind, frequency, start date and
# target table. `BENCHMARK_VALUES` maps each table to the type of its value column.
BENCHMARK_SERIES = (
    (11, "SELIC", "rate", "daily", date(2000, 1, 1), "selic_daily"),
    (433, "IPCA", "inflation", "monthly", date(1994, 7, 1), "ipca_monthly"),
    (1, "PTAX", "fx", "daily", date(1999, 1, 1), "ptax_daily"),
)
BENCHMARK_VALUES = {
    "selic_daily": DAILY_RATE,
    "ipca_monthly": MONTHLY_INFLATION,
    "ptax_daily": EXCHANGE_RATE,
}

_ARRIVAL_FIELDS = {"received_at": TIME, "source_url": TEXT}

INPUT_SCHEMAS = {
    "daily_reports": columns(
        report_id=LONG, **REPORT_FIELDS, ingested_at=TIME, source_url=TEXT
    ),
    "report_lines": columns(
        line_id=LONG, **as_string_fields(REPORT_FIELDS), **_ARRIVAL_FIELDS
    ),
    "report_archives": columns(
        archive_id=LONG, **_ARRIVAL_FIELDS, content=BinaryType()
    ),
    "yearly_archives": columns(
        archive_id=LONG, **_ARRIVAL_FIELDS, content=BinaryType()
    ),
    "fund_registry": columns(
        **REGISTRY_FIELDS, ingested_at=TIME, updated_at=TIME, source_url=TEXT
    ),
    "registry_lines": columns(
        line_id=LONG, **as_string_fields(REGISTRY_FIELDS), **_ARRIVAL_FIELDS
    ),
    "registry_files": columns(file_id=LONG, **_ARRIVAL_FIELDS, content=BinaryType()),
    "series_catalog": columns(
        series_code=LONG,
        series_name=TEXT,
        kind=TEXT,
        frequency=TEXT,
        start_date=DATE,
        target_table=TEXT,
    ),
    "series_feed": columns(
        obs_id=LONG,
        series_code=LONG,
        observed_at=TIME,
        valor=DoubleType(),
        published_at=TIME,
    ),
    **{
        name: columns(date=DATE, valor=dtype, ingested_at=TIME, source_api=TEXT)
        for name, dtype in BENCHMARK_VALUES.items()
    },
}
