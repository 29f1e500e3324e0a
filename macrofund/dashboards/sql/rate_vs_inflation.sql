-- uses: macro_monthly
SELECT date, taxa_anual AS selic_anual, acumulado_12m AS ipca_12m FROM macro_monthly ORDER BY date
