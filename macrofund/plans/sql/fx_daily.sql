-- DuckDB divides decimals as doubles. Here and in the other definitions, exact quotients are
-- therefore taken on scaled integers, cut one place beyond the result and then rounded.
SELECT date, valor AS taxa_cambio,
       round(((valor - previous) * 10000)::HUGEINT * 10000000 // (previous * 10000)::HUGEINT
             * 0.00001, 4)::DECIMAL(8, 4) AS variacao_diaria_pct,
       source_api
FROM (SELECT *, lag(valor) OVER (ORDER BY date) AS previous FROM ptax_daily)
