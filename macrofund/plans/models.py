"""Build functions, inputs and storage specs for the nine silver and gold tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType

from macrofund.functions.dates import audit_timestamp
from macrofund.plans import funds, macro
from macrofund.schemas import (
    DAILY_RATE,
    DATE,
    EXCHANGE_RATE,
    FEE_PCT,
    FUND_MONTH_KEY,
    INT,
    MACRO_FIGURE,
    MEAN_HOLDERS,
    MONEY,
    MONTHLY_INFLATION,
    PRICE,
    REPORT_KEY,
    RETURN_PCT,
    TEXT,
    TIME,
    columns,
)
from macrofund.storage.merges import merge_lookback
from macrofund.storage.table import Partitioning, TableSpec, by_month, by_year
from macrofund.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Model:
    """A derived table. `build` takes the bronze sources and models listed in `inputs`.

    `build_from_stored` returns the same rows more cheaply when those inputs are stored tables. With
    `written_in_place`, each task writes the rows it computed, without another shuffle.
    """

    domain: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    spec: TableSpec
    incremental: bool = False
    build_from_stored: Callable[..., DataFrame] | None = None
    written_in_place: bool = False

    def store(
        self,
        warehouse: Warehouse,
        df: DataFrame,
        run_at: datetime | None = None,
        *,
        full_refresh: bool = False,
        is_split: bool = False,
    ) -> None:
        """Add an audit timestamp to `df` and overwrite the table, or merge if it is incremental."""
        table = warehouse.table(self.spec)
        timestamped_df = df.withColumn("transformed_at", audit_timestamp(run_at))
        if self.incremental and table.exists() and not full_refresh:
            merge_lookback(table, timestamped_df, today=run_at and run_at.date())
        else:
            table.replace(timestamped_df, is_split=is_split or self.written_in_place)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the stored table, raising `LookupError` if it has never been built."""
        table = warehouse.table(self.spec)
        if not table.exists():
            raise LookupError(
                f"{self.spec.name} has not been built in {warehouse.root}."
            )
        return table.read()


def _spec(
    layer: str,
    name: str,
    key_cols: tuple[str, ...] = ("date",),
    partitioning: Partitioning | None = None,
    **col_types: DataType,
) -> TableSpec:
    return TableSpec(
        layer, name, columns(**col_types, transformed_at=TIME), key_cols, partitioning
    )


_MODELS_IN_BUILD_ORDER = (
    Model(
        "macro",
        macro.policy_rate_daily,
        ("selic_daily",),
        _spec(
            "silver",
            "policy_rate_daily",
            date=DATE,
            taxa_diaria=DAILY_RATE,
            taxa_anual=MACRO_FIGURE,
            source_api=TEXT,
        ),
    ),
    Model(
        "macro",
        macro.inflation_monthly,
        ("ipca_monthly",),
        _spec(
            "silver",
            "inflation_monthly",
            date=DATE,
            variacao_mensal=MONTHLY_INFLATION,
            acumulado_12m=MACRO_FIGURE,
            source_api=TEXT,
        ),
    ),
    Model(
        "macro",
        macro.fx_daily,
        ("ptax_daily",),
        _spec(
            "silver",
            "fx_daily",
            date=DATE,
            taxa_cambio=EXCHANGE_RATE,
            variacao_diaria_pct=MACRO_FIGURE,
            source_api=TEXT,
        ),
    ),
    Model(
        "funds",
        funds.active_funds,
        ("fund_registry",),
        _spec(
            "silver",
            "active_funds",
            ("cnpj_fundo",),
            cnpj_fundo=TEXT,
            tp_fundo=TEXT,
            denom_social=TEXT,
            sit=TEXT,
            classe=TEXT,
            classe_anbima=TEXT,
            publico_alvo=TEXT,
            fundo_exclusivo=TEXT,
            taxa_adm=FEE_PCT,
            taxa_perfm=FEE_PCT,
            dt_ini_ativ=DATE,
            dt_fim_ativ=DATE,
            admin=TEXT,
            gestor=TEXT,
        ),
    ),
    Model(
        "funds",
        funds.fund_reports,
        ("reports",),
        _spec(
            "silver",
            "fund_reports",
            REPORT_KEY,
            by_month("dt_comptc"),
            cnpj_fundo=TEXT,
            dt_comptc=DATE,
            tp_fundo=TEXT,
            vl_total=MONEY,
            vl_quota=PRICE,
            vl_patrim_liq=MONEY,
            captc_dia=MONEY,
            resg_dia=MONEY,
            captacao_liquida=DecimalType(23, 6),
            nr_cotst=INT,
        ),
        incremental=True,
    ),
    Model(
        "macro",
        macro.macro_monthly,
        ("policy_rate_daily", "inflation_monthly", "fx_daily"),
        _spec(
            "gold",
            "macro_monthly",
            date=DATE,
            taxa_anual=MACRO_FIGURE,
            acumulado_12m=MACRO_FIGURE,
            selic_real=MACRO_FIGURE,
            ptax_media=MACRO_FIGURE,
            ptax_variacao_mensal_pct=MACRO_FIGURE,
        ),
    ),
    Model(
        "macro",
        macro.macro_daily,
        ("policy_rate_daily", "macro_monthly", "fx_daily"),
        _spec(
            "gold",
            "macro_daily",
            date=DATE,
            taxa_anual=MACRO_FIGURE,
            taxa_cambio=EXCHANGE_RATE,
            variacao_diaria_pct=MACRO_FIGURE,
            acumulado_12m=MACRO_FIGURE,
            selic_real=MACRO_FIGURE,
        ),
    ),
    Model(
        "funds",
        funds.fund_daily,
        ("fund_reports",),
        _spec(
            "gold",
            "fund_daily",
            REPORT_KEY,
            # Tasks hold full fund histories; monthly partitions would create too many small files.
            by_year("dt_comptc"),
            cnpj_fundo=TEXT,
            dt_comptc=DATE,
            tp_fundo=TEXT,
            vl_quota=PRICE,
            vl_quota_anterior=PRICE,
            vl_patrim_liq=MONEY,
            captacao_liquida=MONEY,
            rentabilidade_diaria_pct=RETURN_PCT,
        ),
        build_from_stored=funds.fund_daily_from_stored,
        written_in_place=True,
    ),
    Model(
        "funds",
        funds.fund_monthly,
        ("fund_reports", "active_funds", "macro_monthly"),
        _spec(
            "gold",
            "fund_monthly",
            FUND_MONTH_KEY,
            by_month("ano_mes"),
            cnpj_fundo=TEXT,
            ano_mes=DATE,
            tp_fundo=TEXT,
            gestor=TEXT,
            vl_quota_inicial=PRICE,
            vl_quota_final=PRICE,
            rentabilidade_mes_pct=RETURN_PCT,
            captacao_liquida_acumulada=MONEY,
            vl_patrim_liq_medio=MONEY,
            nr_cotst_medio=MEAN_HOLDERS,
            meses_com_dados=INT,
            taxa_anual_bcb=MACRO_FIGURE,
            acumulado_12m_ipca=MACRO_FIGURE,
            alpha_selic=RETURN_PCT,
            alpha_ipca=RETURN_PCT,
        ),
        build_from_stored=partial(funds.fund_monthly, is_split=True),
    ),
)

# In dependency order: every model comes after its inputs.
MODELS = {model.spec.name: model for model in _MODELS_IN_BUILD_ORDER}
