-- uses: macro_monthly
SELECT date, ptax_media, ptax_variacao_mensal_pct FROM macro_monthly ORDER BY date
