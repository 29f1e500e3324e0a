-- uses: first_reports
WITH cells AS (
    SELECT cnpj_fundo, date_trunc('month', dt_comptc)::DATE AS ano_mes,
           unnest(['tp_fundo', 'vl_total', 'vl_quota', 'vl_patrim_liq',
                   'captc_dia', 'resg_dia', 'nr_cotst']) AS column_name,
           unnest([tp_fundo IS NULL, vl_total IS NULL, vl_quota IS NULL, vl_patrim_liq IS NULL,
                   captc_dia IS NULL, resg_dia IS NULL, nr_cotst IS NULL]) AS is_missing
    FROM first_reports
)
SELECT ano_mes, column_name, count(*) AS reports, count(*) FILTER (is_missing) AS failures,
       count(DISTINCT cnpj_fundo) FILTER (is_missing) AS funds
FROM cells
GROUP BY ALL
