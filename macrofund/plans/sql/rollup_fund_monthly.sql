-- uses: fund_reports
SELECT cnpj_fundo, date_trunc('month', dt_comptc)::DATE AS ano_mes,
       max(tp_fundo) AS tp_fundo,
       arg_min_null(vl_quota, dt_comptc) AS vl_quota_inicial,
       arg_max_null(vl_quota, dt_comptc) AS vl_quota_final,
       sum(captacao_liquida)::DECIMAL(22, 6) AS captacao_liquida_acumulada,
       round((sum(vl_patrim_liq) * 10000000)::HUGEINT // nullif(count(vl_patrim_liq), 0)
             * 0.0000001, 6)::DECIMAL(22, 6) AS vl_patrim_liq_medio,
       round(sum(nr_cotst) * 1000 // nullif(count(nr_cotst), 0)
             * 0.001, 2)::DECIMAL(10, 2) AS nr_cotst_medio
FROM fund_reports
GROUP BY 1, 2
