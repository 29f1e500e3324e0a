-- uses: fund_reports, previous_price
SELECT cnpj_fundo, dt_comptc, tp_fundo, p.vl_quota, vl_quota_anterior, vl_patrim_liq,
       captacao_liquida::DECIMAL(22, 6) AS captacao_liquida,
       round(((p.vl_quota - vl_quota_anterior) * 100000000)::HUGEINT * 1000000000
             // nullif((vl_quota_anterior * 100000000)::HUGEINT, 0)
             * 0.0000001, 6)::DECIMAL(20, 6) AS rentabilidade_diaria_pct
FROM fund_reports JOIN previous_price p USING (cnpj_fundo, dt_comptc)
