-- uses: plausible_months
SELECT ano_mes,
       round((sum(rentabilidade_mes_pct) * 1000000)::HUGEINT // count(*)
             * 0.000001, 4)::DECIMAL(20, 4) AS rent_media_mercado,
       round((acumulado_12m_ipca * 100000)::HUGEINT // 12
             * 0.00001, 4)::DECIMAL(8, 4) AS ipca_mensal
FROM plausible_months
WHERE acumulado_12m_ipca IS NOT NULL
GROUP BY ano_mes, acumulado_12m_ipca ORDER BY ano_mes
