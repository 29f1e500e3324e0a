-- uses: first_reports, dedupe_keep_first
SELECT cnpj_fundo, dt_comptc, tp_fundo, vl_total, vl_quota, vl_patrim_liq, captc_dia, resg_dia,
       nr_cotst, source_url
FROM first_reports
UNION ALL
SELECT * EXCLUDE (line_id)
FROM dedupe_keep_first ANTI JOIN first_reports USING (cnpj_fundo, dt_comptc)
