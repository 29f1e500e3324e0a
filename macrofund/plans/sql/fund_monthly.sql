-- uses: rollup_fund_monthly, months_with_data, active_funds, macro_monthly
WITH returns AS (
    SELECT *,
           round(((vl_quota_final - vl_quota_inicial) * 100000000)::HUGEINT * 1000000000
                 // nullif((vl_quota_inicial * 100000000)::HUGEINT, 0)
                 * 0.0000001, 6)::DECIMAL(20, 6) AS earned
    FROM rollup_fund_monthly
)
SELECT cnpj_fundo, ano_mes, returns.tp_fundo, gestor, vl_quota_inicial, vl_quota_final,
       earned AS rentabilidade_mes_pct,
       captacao_liquida_acumulada, vl_patrim_liq_medio, nr_cotst_medio, meses_com_dados,
       taxa_anual AS taxa_anual_bcb, acumulado_12m AS acumulado_12m_ipca,
       round(((12 * earned - taxa_anual) * 10000000)::HUGEINT // 12
             * 0.0000001, 6)::DECIMAL(20, 6) AS alpha_selic,
       round(((12 * earned - acumulado_12m) * 10000000)::HUGEINT // 12
             * 0.0000001, 6)::DECIMAL(20, 6) AS alpha_ipca
FROM returns
JOIN months_with_data USING (cnpj_fundo)
LEFT JOIN active_funds USING (cnpj_fundo)
LEFT JOIN macro_monthly ON date = ano_mes
