"""Test that dashboard cards return rows in display order."""

import pytest
from pyspark.sql.functions import xxhash64

from macrofund.dashboards import funds, macro
from macrofund.plans.dataset import Dataset
from macrofund.storage.scratch import materialize

SORT_KEYS = {
    **dict.fromkeys(macro.CARDS, lambda row: row.date),
    funds.share_beating_rate: lambda row: row.ano_mes,
    funds.assets_by_type: lambda row: row.ano_mes,
    funds.net_flow_by_month: lambda row: row.ano_mes,
    funds.holders_by_type: lambda row: row.ano_mes,
    funds.market_vs_rate: lambda row: row.ano_mes,
    funds.market_vs_inflation: lambda row: row.ano_mes,
    funds.return_histogram: lambda row: row.from_pct,
    funds.rate_alpha_by_type: lambda row: -row.alpha_selic_medio,
    funds.inflation_alpha_by_type: lambda row: -row.alpha_ipca_medio,
    funds.top_fund_months: lambda row: (
        -row.rentabilidade_mes_pct,
        row.cnpj_fundo,
        row.ano_mes,
    ),
    funds.top_managers: lambda row: (-row.alpha_selic_medio, row.gestor),
}


@pytest.fixture(scope="module")
def gold(spark, sample):
    """Materialize the two gold tables that the cards read, in pseudorandom row order."""
    tables = map(Dataset(spark, sample).model, ("macro_monthly", "fund_monthly"))
    return [materialize(df.orderBy(xxhash64(*df.columns)), "test") for df in tables]


@pytest.mark.parametrize("card", SORT_KEYS)
def test_card_returns_sorted_rows(gold, card):
    macro_monthly_df, fund_monthly_df = gold
    rows = card(macro_monthly_df if card in macro.CARDS else fund_monthly_df).collect()
    keys = list(map(SORT_KEYS[card], rows))
    assert len(set(keys)) > 2 and keys == sorted(keys)
