-- uses: fund_monthly
SELECT cnpj_fundo, ano_mes, reports, vl_quota_inicial, vl_quota_final, rentabilidade_mes_pct,
       captacao_liquida_acumulada, vl_patrim_liq_medio
FROM fund_monthly JOIN (
    SELECT cnpj_fundo, date_trunc('month', dt_comptc)::DATE AS ano_mes,
           count(DISTINCT dt_comptc) AS reports
    FROM daily_reports GROUP BY ALL
) USING (cnpj_fundo, ano_mes)
