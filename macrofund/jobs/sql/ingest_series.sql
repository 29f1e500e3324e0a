-- uses: usable_answers
WITH runs(run, today) AS (
    VALUES (1, DATE '2024-10-15'), (2, DATE '2025-02-07')
), starting AS (
    SELECT series_code, date, valor::DECIMAL(12, 6) AS valor
    FROM series_catalog JOIN (
        SELECT 'selic_daily' AS target_table, date, valor FROM selic_daily
        UNION ALL SELECT 'ipca_monthly', date, valor FROM ipca_monthly
        UNION ALL SELECT 'ptax_daily', date, valor FROM ptax_daily
    ) USING (target_table)
), visible AS (
    SELECT run, today, series_code, date, arg_min(rounded, obs_id) AS valor
    FROM usable_answers JOIN runs ON published_at::DATE <= today AND date <= today
    GROUP BY ALL
), after_first AS (
    SELECT *, NULL::DATE AS loaded_on FROM starting
    UNION ALL
    SELECT series_code, date, valor, today
    FROM visible JOIN series_catalog USING (series_code)
    LEFT JOIN (SELECT series_code, max(date) AS mark FROM starting GROUP BY 1) USING (series_code)
    WHERE run = 1 AND date >= coalesce(mark + 1, start_date)
      AND (frequency = 'monthly' AND mark >= date_trunc('month', today)) IS NOT TRUE
)
SELECT * FROM after_first
UNION ALL
SELECT series_code, date, valor, today
FROM visible JOIN series_catalog USING (series_code)
LEFT JOIN (SELECT series_code, max(date) AS mark FROM after_first GROUP BY 1) USING (series_code)
WHERE run = 2 AND date >= coalesce(mark + 1, start_date)
  AND (frequency = 'monthly' AND mark >= date_trunc('month', today)) IS NOT TRUE
