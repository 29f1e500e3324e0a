-- uses: fund_monthly
SELECT cnpj_fundo, ano_mes, rentabilidade_mes_pct, alpha_selic, alpha_ipca FROM fund_monthly
