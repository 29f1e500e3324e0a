WITH pairs AS (
    SELECT cnpj_fundo, dt_comptc AS last_report,
           lead(dt_comptc) OVER (PARTITION BY cnpj_fundo ORDER BY dt_comptc) AS next_report
    FROM (SELECT DISTINCT cnpj_fundo, dt_comptc FROM daily_reports)
)
SELECT cnpj_fundo, last_report, next_report, count(*)::INT AS missed_days
FROM pairs JOIN selic_daily ON date > last_report AND date < next_report
GROUP BY ALL
