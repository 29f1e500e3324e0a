-- uses: fund_monthly
SELECT m.cnpj_fundo, m.ano_mes, p.vl_quota_final AS previous_close,
       TRY_CAST(round(((m.vl_quota_final - p.vl_quota_final) * 100000000)::HUGEINT * 1000000000
                      // nullif((p.vl_quota_final * 100000000)::HUGEINT, 0)
                      * 0.0000001, 6) AS DECIMAL(20, 6)) AS close_return_pct,
       close_return_pct - m.rentabilidade_mes_pct AS missed_pct
FROM fund_monthly m
LEFT JOIN fund_monthly p ON p.cnpj_fundo = m.cnpj_fundo AND p.ano_mes = m.ano_mes - INTERVAL 1 MONTH
