-- uses: rated_months, active_funds
SELECT classe,
       CASE WHEN taxa_adm IS NULL THEN 'unknown' WHEN taxa_adm < 1 THEN 'low'
            WHEN taxa_adm < 2 THEN 'middle' ELSE 'high' END AS fee_band,
       count(DISTINCT cnpj_fundo) AS funds, count(*) AS fund_months,
       median(alpha_selic::DOUBLE) AS median_alpha,
       round(count(*) FILTER (alpha_selic > 0) * 10000 // count(*)
             * 0.01, 1)::DECIMAL(4, 1) AS pct_bateu_selic
FROM rated_months JOIN active_funds USING (cnpj_fundo)
GROUP BY 1, 2
