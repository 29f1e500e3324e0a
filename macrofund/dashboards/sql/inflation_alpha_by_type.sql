-- uses: eligible_months
SELECT tp_fundo,
       round((sum(alpha_ipca) * 1000000)::HUGEINT // count(*)
             * 0.000001, 4)::DECIMAL(20, 4) AS alpha_ipca_medio
FROM eligible_months
WHERE alpha_ipca IS NOT NULL
GROUP BY ALL ORDER BY 2 DESC
