-- uses: eligible_months
WITH shares AS (
    SELECT ano_mes, gestor, sum(vl_patrim_liq_medio) AS assets,
           assets / sum(assets) OVER (PARTITION BY ano_mes) AS share
    FROM eligible_months
    WHERE gestor IS NOT NULL AND vl_patrim_liq_medio > 0
    GROUP BY 1, 2
)
SELECT ano_mes, count(*) AS managers, first(gestor ORDER BY assets DESC, gestor) AS largest_manager,
       list_sum(max(share, 5)) AS top5_share, sum(share * share) AS hhi
FROM shares
GROUP BY ano_mes
