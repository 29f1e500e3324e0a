-- uses: eligible_months
SELECT * FROM eligible_months WHERE rentabilidade_mes_pct BETWEEN -100 AND 500
