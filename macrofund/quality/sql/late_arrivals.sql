-- uses: first_reports
WITH arrivals AS (
    SELECT dt_comptc, (ingested_at::DATE - dt_comptc)::INT AS lag_days,
           max(dt_comptc) OVER (
               ORDER BY epoch_us(ingested_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_before
    FROM first_reports
)
SELECT date_trunc('month', dt_comptc)::DATE AS ano_mes, count(*) AS reports,
       list(lag_days ORDER BY lag_days)[(count(*) + 1) // 2] AS median_lag_days,
       max(lag_days) AS max_lag_days,
       count(*) FILTER (newest_before - dt_comptc > 30) AS beyond_lookback
FROM arrivals
GROUP BY 1
