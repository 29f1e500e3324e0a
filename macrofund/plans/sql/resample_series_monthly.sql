-- uses: clean_observations
WITH days AS (
    SELECT series_code, date, valor,
           CASE WHEN kind = 'rate' AND abs(valor) < 1000
                THEN TRY_CAST((pow(1 + valor::DOUBLE / 100, 252) - 1) * 100 AS DECIMAL(8, 4))
           END AS annual
    FROM clean_observations JOIN series_catalog USING (series_code)
)
SELECT series_code, date_trunc('month', date)::DATE AS ano_mes, count(*) AS observations,
       arg_min(valor, date) AS first_valor, arg_max(valor, date) AS last_valor,
       round((sum(valor) * 10000000)::HUGEINT // count(*)
             * 0.0000001, 6)::DECIMAL(12, 6) AS mean_valor,
       round((sum(annual) * 100000)::HUGEINT // nullif(count(annual), 0)
             * 0.00001, 4)::DECIMAL(8, 4) AS taxa_anual
FROM days
GROUP BY 1, 2
