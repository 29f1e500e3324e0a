-- uses: policy_rate_daily, inflation_monthly, fx_daily
WITH means AS (
    SELECT i.date, i.acumulado_12m,
           round((sum(taxa_anual) * 100000)::HUGEINT // count(*) * 0.00001, 4) AS rate,
           round((sum(taxa_cambio) * 100000)::HUGEINT // count(*) * 0.00001, 4) AS fx
    FROM policy_rate_daily s
    JOIN fx_daily p ON p.date = s.date
    JOIN inflation_monthly i ON i.date = date_trunc('month', s.date)
    WHERE i.acumulado_12m IS NOT NULL
    GROUP BY ALL
)
SELECT date, rate::DECIMAL(8, 4) AS taxa_anual, acumulado_12m,
       (rate - acumulado_12m)::DECIMAL(8, 4) AS selic_real,
       fx::DECIMAL(8, 4) AS ptax_media,
       round(((fx - previous) * 10000)::HUGEINT * 10000000 // (previous * 10000)::HUGEINT
             * 0.00001, 4)::DECIMAL(8, 4) AS ptax_variacao_mensal_pct
FROM (SELECT *, lag(fx) OVER (ORDER BY date) AS previous FROM means)
