WITH RECURSIVE starts AS (
    SELECT series_code, start_date AS chunk_start FROM series_catalog
    UNION ALL
    SELECT series_code, (chunk_start + INTERVAL 9 YEAR)::DATE + 1
    FROM starts WHERE chunk_start <= DATE '2025-02-07'
), chunks AS (
    SELECT *, least((chunk_start + INTERVAL 9 YEAR)::DATE, DATE '2025-02-07') AS chunk_end
    FROM starts
)
SELECT series_code, chunk_start, chunk_end, obs_id, observed_at,
       CASE WHEN NOT isnan(valor) THEN valor END AS valor
FROM chunks JOIN series_feed USING (series_code)
WHERE observed_at::DATE BETWEEN chunk_start AND chunk_end
