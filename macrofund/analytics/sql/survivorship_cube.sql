-- uses: rated_months, active_funds
SELECT grouping(ano, tp_fundo, active)::INT AS rolled_up, ano, tp_fundo, active,
       count(DISTINCT cnpj_fundo) AS funds, count(*) AS fund_months,
       round(count(*) FILTER (alpha_selic > 0) * 10000 // count(*)
             * 0.01, 1)::DECIMAL(4, 1) AS pct_bateu_selic
FROM (
    SELECT *, year(ano_mes)::INT AS ano,
           cnpj_fundo IN (SELECT cnpj_fundo FROM active_funds) AS active
    FROM rated_months
)
GROUP BY CUBE (ano, tp_fundo, active) HAVING count(*) > 0
