-- uses: eligible_months
SELECT cnpj_fundo, ano_mes, tp_fundo, rentabilidade_mes_pct, captacao_liquida_acumulada,
       vl_patrim_liq_medio, meses_com_dados, alpha_selic
FROM eligible_months
WHERE tp_fundo IN ('FI', 'FIF') AND ano_mes BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
