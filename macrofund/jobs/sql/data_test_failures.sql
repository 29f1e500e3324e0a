-- uses: active_funds, fund_reports, fund_daily
-- Only these tests can fail: the other columns are keys, or are computed from filled ones.
WITH failures(table_name, column_name, check_name, severity, cnpj_fundo, row_date, value) AS (
    SELECT 'active_funds', 'tp_fundo', 'not_null', 'error', cnpj_fundo, NULL, NULL
    FROM active_funds WHERE tp_fundo IS NULL
    UNION ALL
    SELECT 'active_funds', 'denom_social', 'not_null', 'error', cnpj_fundo, NULL, NULL
    FROM active_funds WHERE denom_social IS NULL
    UNION ALL
    SELECT 'active_funds', 'fundo_exclusivo', 'accepted_values', 'warn', cnpj_fundo, NULL,
           fundo_exclusivo
    FROM active_funds WHERE fundo_exclusivo NOT IN ('S', 'N')
    UNION ALL
    SELECT 'fund_reports', 'cnpj_fundo', 'relationships', 'warn', cnpj_fundo, dt_comptc, cnpj_fundo
    FROM fund_reports ANTI JOIN active_funds USING (cnpj_fundo)
    UNION ALL
    SELECT 'fund_daily', 'cnpj_fundo', 'relationships', 'warn', cnpj_fundo, dt_comptc, cnpj_fundo
    FROM fund_daily ANTI JOIN active_funds USING (cnpj_fundo)
)
SELECT * FROM failures
