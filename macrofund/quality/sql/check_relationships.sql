-- uses: active_funds
SELECT d.cnpj_fundo,
       CASE WHEN r.cnpj_fundo IS NULL THEN 'unregistered' ELSE 'inactive' END AS reason,
       sit, count(DISTINCT dt_comptc) AS reports,
       min(dt_comptc) AS first_date, max(dt_comptc) AS last_date
FROM daily_reports d LEFT JOIN fund_registry r ON r.cnpj_fundo = d.cnpj_fundo
WHERE d.cnpj_fundo NOT IN (SELECT cnpj_fundo FROM active_funds)
GROUP BY ALL
