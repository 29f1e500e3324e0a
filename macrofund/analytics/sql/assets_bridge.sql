-- uses: fund_reports
WITH closes AS (
    SELECT cnpj_fundo, date_trunc('month', dt_comptc)::DATE AS ano_mes,
           max(dt_comptc) AS closed_on, arg_max(vl_patrim_liq, dt_comptc) AS assets
    FROM fund_reports WHERE vl_patrim_liq IS NOT NULL GROUP BY ALL
), this_month AS (
    SELECT c.cnpj_fundo, ano_mes, assets AS closing, sum(captacao_liquida) AS flow
    FROM closes c
    JOIN fund_reports r ON r.cnpj_fundo = c.cnpj_fundo AND dt_comptc BETWEEN ano_mes AND closed_on
    GROUP BY ALL
), month_before AS (
    SELECT cnpj_fundo, (ano_mes + INTERVAL 1 MONTH)::DATE AS ano_mes, assets AS opening FROM closes
), totals AS (
    SELECT classe, ano_mes, coalesce(sum(opening), 0) AS opening_assets,
           coalesce(sum(closing) FILTER (opening IS NULL), 0) AS entered,
           coalesce(sum(opening) FILTER (closing IS NULL), 0) AS exited,
           coalesce(sum(flow) FILTER (opening IS NOT NULL), 0) AS net_flow,
           coalesce(sum(closing), 0) AS closing_assets
    FROM this_month
    FULL JOIN month_before USING (cnpj_fundo, ano_mes)
    LEFT JOIN fund_registry USING (cnpj_fundo)
    WHERE ano_mes <= (SELECT max(ano_mes) FROM closes)
    GROUP BY ALL
)
SELECT * EXCLUDE (closing_assets),
       closing_assets - opening_assets - entered + exited - net_flow AS valuation, closing_assets
FROM totals
