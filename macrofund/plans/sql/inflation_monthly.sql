SELECT date, valor AS variacao_mensal,
       CASE WHEN count(*) OVER recent = 12
            THEN ((product(1 + valor::DOUBLE / 100) OVER recent - 1) * 100)::DECIMAL(8, 4)
       END AS acumulado_12m,
       source_api
FROM ipca_monthly
WINDOW recent AS (ORDER BY date ROWS 11 PRECEDING)
