-- uses: fund_reports
WITH pairs AS (
    SELECT *, lag(dt_comptc) OVER fund AS previous_date, lag(vl_quota) OVER fund AS previous_price,
           lag(vl_patrim_liq) OVER fund AS previous_assets
    FROM fund_reports
    WINDOW fund AS (PARTITION BY cnpj_fundo ORDER BY dt_comptc)
)
SELECT cnpj_fundo, dt_comptc, previous_date,
       vl_patrim_liq - captacao_liquida
           - previous_assets::DOUBLE * vl_quota / nullif(previous_price, 0) AS unexplained
FROM pairs
WHERE vl_quota > 0 AND previous_price > 0 AND previous_assets > 0
  AND abs(unexplained) > previous_assets / 100
