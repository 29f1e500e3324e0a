-- uses: rated_months
SELECT ano_mes,
       round(count(*) FILTER (alpha_selic > 0) * 10000 // count(*)
             * 0.01, 1)::DECIMAL(4, 1) AS pct_bateu_selic
FROM rated_months
GROUP BY ALL ORDER BY ano_mes
