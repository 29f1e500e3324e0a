-- uses: first_reports
WITH lives AS (
    SELECT cnpj_fundo, min(dt_comptc) AS first_date, max(dt_comptc) AS last_date
    FROM first_reports GROUP BY ALL
)
SELECT l.cnpj_fundo, s.date, max(r.dt_comptc) AS report_date,
       arg_max(r.vl_quota, r.dt_comptc) AS vl_quota,
       arg_max(r.vl_patrim_liq, r.dt_comptc) AS vl_patrim_liq,
       arg_max(r.nr_cotst, r.dt_comptc) AS nr_cotst
FROM lives l
JOIN selic_daily s ON s.date BETWEEN first_date AND last_date
JOIN first_reports r ON r.cnpj_fundo = l.cnpj_fundo AND r.dt_comptc <= s.date
GROUP BY ALL
