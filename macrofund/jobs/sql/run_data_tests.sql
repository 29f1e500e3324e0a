-- uses: policy_rate_daily, inflation_monthly, fx_daily, macro_monthly, macro_daily
-- uses: active_funds, fund_reports, fund_daily, fund_monthly
WITH missing(table_name, column_name, failures) AS (
    SELECT 'policy_rate_daily', * FROM (
        SELECT count(*) - count(COLUMNS(*)), 0 AS transformed_at
        FROM (SELECT date, taxa_diaria, taxa_anual, source_api FROM policy_rate_daily)
    ) UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'inflation_monthly', * FROM (
        SELECT count(*) - count(COLUMNS(*)), 0 AS transformed_at
        FROM (SELECT date, variacao_mensal, source_api FROM inflation_monthly)
    ) UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fx_daily', * FROM (
        SELECT count(*) - count(COLUMNS(*)), 0 AS transformed_at
        FROM (SELECT date, taxa_cambio, source_api FROM fx_daily)
    ) UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'macro_monthly', * FROM (
        SELECT count(*) - count(COLUMNS(*)), 0 AS transformed_at
        FROM (SELECT date, taxa_anual, acumulado_12m, selic_real, ptax_media FROM macro_monthly)
    ) UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'macro_daily', * FROM (
        SELECT count(*) - count(COLUMNS(*)), 0 AS transformed_at
        FROM (SELECT date, taxa_anual, taxa_cambio, acumulado_12m, selic_real FROM macro_daily)
    ) UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'active_funds', * FROM (
        SELECT count(*) - count(COLUMNS(*)), 0 AS transformed_at
        FROM (SELECT cnpj_fundo, tp_fundo, denom_social, sit FROM active_funds)
    ) UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fund_reports', * FROM (
        SELECT count(*) - count(COLUMNS(*)), 0 AS transformed_at
        FROM (SELECT cnpj_fundo, dt_comptc FROM fund_reports)
    ) UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fund_daily', * FROM (
        SELECT count(*) - count(COLUMNS(*)), 0 AS transformed_at
        FROM (SELECT cnpj_fundo, dt_comptc FROM fund_daily)
    ) UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fund_monthly', * FROM (
        SELECT count(*) - count(COLUMNS(*)), 0 AS transformed_at
        FROM (SELECT cnpj_fundo, ano_mes, meses_com_dados FROM fund_monthly)
    ) UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
), repeated(table_name, column_name, failures) AS (
    SELECT 'policy_rate_daily', 'date', count(*)
    FROM (SELECT 1 FROM policy_rate_daily GROUP BY date HAVING count(date) > 1)
    UNION ALL
    SELECT 'inflation_monthly', 'date', count(*)
    FROM (SELECT 1 FROM inflation_monthly GROUP BY date HAVING count(date) > 1)
    UNION ALL
    SELECT 'fx_daily', 'date', count(*)
    FROM (SELECT 1 FROM fx_daily GROUP BY date HAVING count(date) > 1)
    UNION ALL
    SELECT 'macro_monthly', 'date', count(*)
    FROM (SELECT 1 FROM macro_monthly GROUP BY date HAVING count(date) > 1)
    UNION ALL
    SELECT 'macro_daily', 'date', count(*)
    FROM (SELECT 1 FROM macro_daily GROUP BY date HAVING count(date) > 1)
    UNION ALL
    SELECT 'active_funds', 'cnpj_fundo', count(*)
    FROM (SELECT 1 FROM active_funds GROUP BY cnpj_fundo HAVING count(cnpj_fundo) > 1)
), tests(table_name, column_name, check_name, severity, failures) AS (
    SELECT table_name, column_name, 'not_null', 'error', failures FROM missing
    UNION ALL
    SELECT table_name, column_name, 'unique', 'error', failures FROM repeated
    UNION ALL
    SELECT 'active_funds', 'sit', 'accepted_values', 'error', count(DISTINCT sit)
    FROM active_funds WHERE sit NOT IN ('EM FUNCIONAMENTO NORMAL', 'LIQUIDAÇÃO')
    UNION ALL
    SELECT 'active_funds', 'fundo_exclusivo', 'accepted_values', 'warn',
           count(DISTINCT fundo_exclusivo)
    FROM active_funds WHERE fundo_exclusivo NOT IN ('S', 'N')
    UNION ALL
    SELECT 'fund_reports', 'cnpj_fundo', 'relationships', 'warn', count(*)
    FROM fund_reports ANTI JOIN active_funds USING (cnpj_fundo)
    UNION ALL
    SELECT 'fund_daily', 'cnpj_fundo', 'relationships', 'warn', count(*)
    FROM fund_daily ANTI JOIN active_funds USING (cnpj_fundo)
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM tests
