-- uses: plausible_months
SELECT rentabilidade_mes_pct FROM plausible_months
