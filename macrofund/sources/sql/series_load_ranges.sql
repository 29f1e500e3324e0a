-- uses: clean_observations
WITH marks AS (
    SELECT series_code, start_date, max(date) AS last_date,
           CASE WHEN max(date) IS NULL THEN 'backfill'
                WHEN frequency = 'monthly' AND max(date) >= DATE '2025-02-01' THEN 'skip'
                WHEN max(date) >= DATE '2025-02-07' THEN 'skip'
                ELSE 'delta' END AS action
    FROM series_catalog LEFT JOIN clean_observations USING (series_code)
    GROUP BY series_code, start_date, frequency
)
SELECT series_code, last_date, action,
       CASE action WHEN 'backfill' THEN start_date
                   WHEN 'delta' THEN last_date + 1 END AS range_start,
       CASE WHEN action <> 'skip' THEN DATE '2025-02-07' END AS range_end
FROM marks
