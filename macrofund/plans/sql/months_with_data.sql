SELECT cnpj_fundo, count(DISTINCT date_trunc('month', dt_comptc))::INT AS meses_com_dados
FROM daily_reports
GROUP BY ALL
