-- uses: rated_months, period_open_close
WITH spans AS (
    SELECT cnpj_fundo, ano_mes, rentabilidade_mes_pct, alpha_selic,
           ((coalesce(product(1 + valor / 100), 1) - 1) * 100)::DECIMAL(20, 6) AS accrued_pct
    FROM rated_months JOIN period_open_close USING (cnpj_fundo, ano_mes)
    LEFT JOIN selic_daily ON date >= first_date AND date < last_date
    WHERE first_date < last_date
    GROUP BY 1, 2, 3, 4
)
SELECT ano_mes, count(*) AS funds,
       round(count(*) FILTER (alpha_selic > 0) * 10000 // count(*)
             * 0.01, 1)::DECIMAL(4, 1) AS pct_bateu_selic,
       round(count(*) FILTER (rentabilidade_mes_pct > accrued_pct) * 10000 // count(*)
             * 0.01, 1)::DECIMAL(4, 1) AS pct_beating_accrued
FROM spans
GROUP BY ano_mes ORDER BY ano_mes
