SELECT *
FROM daily_reports
QUALIFY row_number() OVER (PARTITION BY cnpj_fundo, dt_comptc ORDER BY report_id) = 1
