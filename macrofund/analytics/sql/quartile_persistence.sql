-- uses: plausible_months
WITH ranked AS (
    SELECT cnpj_fundo, ano_mes,
           (1 + 4 * (rank() OVER (PARTITION BY ano_mes ORDER BY rentabilidade_mes_pct DESC) - 1)
                // count(*) OVER (PARTITION BY ano_mes))::INT AS quartile
    FROM plausible_months
)
SELECT a.quartile AS from_quartile, b.quartile AS to_quartile, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY a.quartile) AS share
FROM ranked a
JOIN ranked b ON b.cnpj_fundo = a.cnpj_fundo AND b.ano_mes = a.ano_mes + INTERVAL 1 MONTH
GROUP BY 1, 2
