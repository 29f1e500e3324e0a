SELECT cnpj_fundo, dt_comptc, count(*) AS row_count, count(DISTINCT report_id) AS deliveries,
       count(DISTINCT (tp_fundo, vl_total, vl_quota, vl_patrim_liq, captc_dia, resg_dia, nr_cotst))
           AS versions,
       min(report_id) AS kept_report_id
FROM daily_reports
GROUP BY ALL HAVING count(*) > 1
