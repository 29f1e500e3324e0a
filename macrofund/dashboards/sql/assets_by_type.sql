-- uses: eligible_months
SELECT ano_mes, tp_fundo, sum(vl_patrim_liq_medio)::DECIMAL(32, 6) AS pl_total
FROM eligible_months
GROUP BY ALL ORDER BY ano_mes
