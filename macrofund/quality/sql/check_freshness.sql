WITH loads(table_name, last_loaded_at, warn_hours, error_hours) AS (
    SELECT 'selic_daily', max(ingested_at), 48, 168 FROM selic_daily
    UNION ALL SELECT 'ipca_monthly', max(ingested_at), 48, 168 FROM ipca_monthly
    UNION ALL SELECT 'ptax_daily', max(ingested_at), 48, 168 FROM ptax_daily
    UNION ALL SELECT 'fund_registry', max(updated_at), 26, 50 FROM fund_registry
)
SELECT table_name, last_loaded_at,
       (epoch_us(TIMESTAMP '2025-02-05 12:00:00') - epoch_us(last_loaded_at))
           // 1000000 AS age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > error_hours * 3600 THEN 'error'
            WHEN age_seconds > warn_hours * 3600 THEN 'warn'
            ELSE 'pass' END AS status
FROM loads
