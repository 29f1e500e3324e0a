-- uses: fund_reports
SELECT cnpj_fundo, dt_comptc, date AS fx_date, valor AS taxa_cambio,
       vl_patrim_liq / valor AS assets_usd, captacao_liquida / valor AS net_flow_usd
FROM fund_reports ASOF LEFT JOIN (SELECT * FROM ptax_daily WHERE valor > 0) ON dt_comptc >= date
