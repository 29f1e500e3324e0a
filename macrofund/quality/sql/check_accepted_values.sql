SELECT 'sit' AS column_name, sit AS value, 'error' AS severity, count(*) AS funds
FROM fund_registry WHERE sit NOT IN ('EM FUNCIONAMENTO NORMAL', 'LIQUIDAÇÃO') GROUP BY sit
UNION ALL
SELECT 'fundo_exclusivo', fundo_exclusivo, 'warn', count(*)
FROM fund_registry WHERE fundo_exclusivo NOT IN ('S', 'N') GROUP BY fundo_exclusivo
