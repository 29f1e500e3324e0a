-- uses: plausible_months
SELECT cnpj_fundo, coalesce(gestor, 'Não informado') AS gestor, ano_mes,
       round(rentabilidade_mes_pct, 4)::DECIMAL(20, 4) AS rentabilidade_mes_pct
FROM plausible_months
ORDER BY 4 DESC, 1, 3 LIMIT 10
