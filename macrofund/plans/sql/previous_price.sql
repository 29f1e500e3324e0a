-- uses: first_reports
SELECT cnpj_fundo, dt_comptc, vl_quota,
       lag(vl_quota) OVER (PARTITION BY cnpj_fundo ORDER BY dt_comptc) AS vl_quota_anterior
FROM first_reports
