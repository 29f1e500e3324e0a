-- uses: plausible_months
SELECT ano_mes,
       round((sum(rentabilidade_mes_pct) * 1000000)::HUGEINT // count(*)
             * 0.000001, 4)::DECIMAL(20, 4) AS rent_media_mercado,
       round((taxa_anual_bcb * 100000)::HUGEINT // 12
             * 0.00001, 4)::DECIMAL(8, 4) AS selic_mensal
FROM plausible_months
WHERE taxa_anual_bcb IS NOT NULL
GROUP BY ano_mes, taxa_anual_bcb ORDER BY ano_mes
