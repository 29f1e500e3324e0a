-- uses: clean_observations
SELECT series_code, date, valor,
       CASE WHEN count(*) OVER recent = 12 AND min(valor) OVER recent > -100
            THEN TRY_CAST((product(1 + valor::DOUBLE / 100) OVER recent - 1) * 100 AS DECIMAL(8, 4))
       END AS acumulado_12m
FROM clean_observations JOIN series_catalog USING (series_code)
WHERE kind = 'inflation'
WINDOW recent AS (PARTITION BY series_code ORDER BY date ROWS 11 PRECEDING)
