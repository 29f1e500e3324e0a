-- uses: fund_daily
WITH days AS (
    SELECT cnpj_fundo, year(date)::INT AS ano, rentabilidade_diaria_pct AS earned,
           earned - valor AS excess
    FROM fund_daily JOIN selic_daily ON date = dt_comptc
    WHERE rentabilidade_diaria_pct BETWEEN -100 AND 500
)
SELECT cnpj_fundo, ano, count(*) AS days, count(*) FILTER (excess > 0) AS days_beating,
       stddev_samp(earned) * sqrt(252) AS volatility_pct,
       CASE WHEN count(DISTINCT excess) > 1
            THEN avg(excess) / stddev_samp(excess) * sqrt(252) END AS sharpe
FROM days
GROUP BY 1, 2 HAVING count(*) >= 20
