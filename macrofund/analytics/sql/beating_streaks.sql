-- uses: rated_months
WITH wins AS (
    SELECT *, lag(ano_mes) OVER fund IS DISTINCT FROM ano_mes - INTERVAL 1 MONTH AS opens
    FROM rated_months WHERE alpha_selic > 0
    WINDOW fund AS (PARTITION BY cnpj_fundo ORDER BY ano_mes)
), streaks AS (
    SELECT *, max(ano_mes) FILTER (opens) OVER (PARTITION BY cnpj_fundo ORDER BY ano_mes) AS opened
    FROM wins
)
SELECT cnpj_fundo, opened AS first_month, max(ano_mes) AS last_month, count(*)::INT AS months,
       sum(alpha_selic)::DECIMAL(30, 6) AS total_alpha
FROM streaks
GROUP BY ALL
