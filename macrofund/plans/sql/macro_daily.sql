-- uses: policy_rate_daily, fx_daily, macro_monthly
SELECT s.date, s.taxa_anual, p.taxa_cambio, p.variacao_diaria_pct, m.acumulado_12m,
       (s.taxa_anual - m.acumulado_12m)::DECIMAL(8, 4) AS selic_real
FROM policy_rate_daily s
JOIN fx_daily p ON p.date = s.date
JOIN macro_monthly m ON m.date = date_trunc('month', s.date)
