-- uses: first_reports
SELECT cnpj_fundo, date_trunc('month', dt_comptc)::DATE AS ano_mes,
       min(dt_comptc) AS first_date, max(dt_comptc) AS last_date,
       arg_min_null(vl_quota, dt_comptc) AS vl_quota_inicial,
       arg_max_null(vl_quota, dt_comptc) AS vl_quota_final
FROM first_reports
GROUP BY 1, 2
