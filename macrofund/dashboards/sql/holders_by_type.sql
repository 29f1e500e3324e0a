-- uses: eligible_months
SELECT ano_mes, tp_fundo,
       round((sum(nr_cotst_medio) * 100)::HUGEINT // nullif(count(nr_cotst_medio), 0)
             * 0.01)::DECIMAL(10, 0) AS cotistas_medio
FROM eligible_months
GROUP BY ALL ORDER BY ano_mes
