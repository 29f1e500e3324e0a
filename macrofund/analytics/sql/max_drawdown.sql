-- uses: first_reports
WITH prices AS (
    SELECT cnpj_fundo, dt_comptc AS day, vl_quota AS price,
           max(vl_quota) OVER (PARTITION BY cnpj_fundo ORDER BY dt_comptc) AS peak
    FROM first_reports WHERE vl_quota > 0
), worst AS (
    SELECT *,
           round(((peak - price) * 100000000)::HUGEINT * 1000000000 // (peak * 100000000)::HUGEINT
                 * 0.0000001, 6)::DECIMAL(9, 6) AS fall
    FROM prices
    QUALIFY row_number() OVER (PARTITION BY cnpj_fundo ORDER BY fall DESC, day) = 1
)
SELECT cnpj_fundo, fall AS drawdown_pct,
       min(p.day) FILTER (fall > 0 AND p.price = w.peak) AS peak_date,
       min(w.day) FILTER (fall > 0) AS trough_date,
       min(p.day) FILTER (fall > 0 AND p.price >= w.peak AND p.day > w.day) AS recovery_date
FROM worst w JOIN prices p USING (cnpj_fundo)
GROUP BY 1, 2
