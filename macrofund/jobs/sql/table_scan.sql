-- uses: first_reports
SELECT cnpj_fundo, dt_comptc, tp_fundo, vl_total, vl_quota, vl_patrim_liq, captc_dia, resg_dia,
       nr_cotst, ingested_at, source_url
FROM first_reports
WHERE dt_comptc >= (SELECT max(dt_comptc) - 30 FROM first_reports)
