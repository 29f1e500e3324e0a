-- uses: first_reports
SELECT cnpj_fundo, dt_comptc, tp_fundo, vl_total, vl_quota, vl_patrim_liq, captc_dia, resg_dia,
       captc_dia - resg_dia AS captacao_liquida, nr_cotst
FROM first_reports
