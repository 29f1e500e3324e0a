-- uses: policy_rate_daily, inflation_monthly, fx_daily, macro_monthly, macro_daily
-- uses: active_funds, fund_reports, fund_daily, fund_monthly
SELECT * FROM (
    SELECT 'policy_rate_daily', count(*), min(date), max(date),
           sum(taxa_anual)::DECIMAL(38, 6)
    FROM policy_rate_daily
    UNION ALL
    SELECT 'inflation_monthly', count(*), min(date), max(date),
           sum(acumulado_12m)::DECIMAL(38, 6)
    FROM inflation_monthly
    UNION ALL
    SELECT 'fx_daily', count(*), min(date), max(date),
           sum(variacao_diaria_pct)::DECIMAL(38, 6)
    FROM fx_daily
    UNION ALL
    SELECT 'macro_monthly', count(*), min(date), max(date),
           sum(selic_real)::DECIMAL(38, 6)
    FROM macro_monthly
    UNION ALL
    SELECT 'macro_daily', count(*), min(date), max(date),
           sum(selic_real)::DECIMAL(38, 6)
    FROM macro_daily
    UNION ALL
    SELECT 'active_funds', count(*), min(dt_ini_ativ), max(dt_ini_ativ),
           sum(taxa_adm)::DECIMAL(38, 6)
    FROM active_funds
    UNION ALL
    SELECT 'fund_reports', count(*), min(dt_comptc), max(dt_comptc),
           sum(captacao_liquida)::DECIMAL(38, 6)
    FROM fund_reports
    UNION ALL
    SELECT 'fund_daily', count(*), min(dt_comptc), max(dt_comptc),
           sum(rentabilidade_diaria_pct)::DECIMAL(38, 6)
    FROM fund_daily
    UNION ALL
    SELECT 'fund_monthly', count(*), min(ano_mes), max(ano_mes),
           sum(alpha_selic)::DECIMAL(38, 6)
    FROM fund_monthly
) AS summary(table_name, row_count, first_date, last_date, total)
