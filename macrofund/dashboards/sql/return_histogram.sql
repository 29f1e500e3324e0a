-- uses: plausible_months
SELECT floor(rentabilidade_mes_pct * 2) / 2 AS from_pct, count(*) AS fund_months
FROM plausible_months
GROUP BY ALL ORDER BY from_pct
