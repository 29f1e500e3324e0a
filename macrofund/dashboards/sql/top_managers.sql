-- uses: rated_months
SELECT gestor, count(DISTINCT cnpj_fundo) AS qtd_fundos,
       round((sum(alpha_selic) * 1000000)::HUGEINT // count(*)
             * 0.000001, 4)::DECIMAL(20, 4) AS alpha_selic_medio,
       round((sum(vl_patrim_liq_medio) * 1000000)::HUGEINT // nullif(count(vl_patrim_liq_medio), 0)
             * 0.000001)::DECIMAL(22, 0) AS pl_medio
FROM rated_months
WHERE gestor IS NOT NULL
GROUP BY gestor HAVING qtd_fundos >= 2
ORDER BY 3 DESC, 1 LIMIT 10
