-- The text of a double is its shortest decimal form, and that is what gets rounded.
SELECT obs_id, series_code, observed_at::DATE AS date, published_at,
       TRY_CAST(valor::VARCHAR AS DECIMAL(38, 28)) AS shortest,
       TRY_CAST(round(shortest, 6) AS DECIMAL(12, 6)) AS as_rate,
       TRY_CAST(round(shortest, 4) AS DECIMAL(12, 6)) AS as_other,
       CASE WHEN kind = 'rate' THEN as_rate ELSE as_other END AS rounded
FROM series_feed JOIN series_catalog USING (series_code)
WHERE rounded IS NOT NULL
