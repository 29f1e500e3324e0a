-- uses: plausible_months
WITH classes AS (
    SELECT classe, ano_mes, count(*) AS funds,
           sum(rentabilidade_mes_pct::DOUBLE * vl_patrim_liq_medio) / sum(vl_patrim_liq_medio)
               AS weighted_return_pct
    FROM plausible_months LEFT JOIN fund_registry USING (cnpj_fundo)
    WHERE vl_patrim_liq_medio > 0
    GROUP BY ALL
)
SELECT *,
       100 * product(1 + weighted_return_pct / 100) OVER (PARTITION BY classe ORDER BY ano_mes)
           AS index_level
FROM classes
