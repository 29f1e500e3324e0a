-- uses: eligible_months
SELECT ano_mes, sum(captacao_liquida_acumulada)::DECIMAL(32, 6) AS captacao_total
FROM eligible_months
GROUP BY ALL ORDER BY ano_mes
