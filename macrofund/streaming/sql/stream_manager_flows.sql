-- uses: fund_reports, active_funds
SELECT coalesce(gestor, 'Não informado') AS gestor,
       date_trunc('week', dt_comptc)::DATE AS week_start,
       count(*) AS reports, sum(captacao_liquida)::DECIMAL(33, 6) AS net_flow
FROM fund_reports LEFT JOIN active_funds USING (cnpj_fundo)
GROUP BY 1, 2
