-- uses: fund_monthly
WITH usable AS (SELECT * FROM fund_monthly WHERE rentabilidade_mes_pct BETWEEN -100 AND 500)
SELECT m.cnpj_fundo, m.ano_mes, product((100 + e.rentabilidade_mes_pct) / 100) AS growth,
       growth / nullif((100 + m.acumulado_12m_ipca) / 100, 0) AS real_growth
FROM usable m
JOIN usable e
  ON e.cnpj_fundo = m.cnpj_fundo AND date_diff('month', e.ano_mes, m.ano_mes) BETWEEN 0 AND 11
GROUP BY m.cnpj_fundo, m.ano_mes, m.acumulado_12m_ipca HAVING count(*) = 12
