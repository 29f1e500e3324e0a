-- uses: macro_monthly
SELECT date, taxa_anual, selic_real FROM macro_monthly ORDER BY date
