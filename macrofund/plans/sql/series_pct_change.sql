-- uses: clean_observations
WITH pairs AS (
    SELECT series_code, date, valor,
           lag(date) OVER series AS previous_date, lag(valor) OVER series AS previous
    FROM clean_observations JOIN series_catalog USING (series_code)
    WHERE kind = 'fx'
    WINDOW series AS (PARTITION BY series_code ORDER BY date)
)
SELECT series_code, date, valor, previous_date,
       TRY_CAST(round(((valor - previous) * 1000000::HUGEINT)::HUGEINT * 10000000
                      // nullif((previous * 1000000::HUGEINT)::HUGEINT, 0)
                      * 0.00001, 4) AS DECIMAL(8, 4)) AS variacao_pct
FROM pairs
