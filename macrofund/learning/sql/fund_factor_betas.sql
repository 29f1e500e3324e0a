-- uses: fund_daily, fx_daily
-- Each beta is the slope on what is left of its factor once the other is regressed out of it.
WITH returns AS (
    SELECT cnpj_fundo, dt_comptc AS date, rentabilidade_diaria_pct::DOUBLE AS y,
           median(rentabilidade_diaria_pct::DOUBLE) OVER (PARTITION BY dt_comptc) AS m
    FROM fund_daily WHERE rentabilidade_diaria_pct BETWEEN -100 AND 500
), days AS (
    SELECT cnpj_fundo, y, m, variacao_diaria_pct::DOUBLE AS d,
           m - d * regr_slope(m, d) OVER fund AS m_alone,
           d - m * regr_slope(d, m) OVER fund AS d_alone,
           var_pop(m) OVER fund > 0 AND var_pop(d) OVER fund > 0
               AND regr_r2(m, d) OVER fund <= 0.999999 AS is_solvable
    FROM returns JOIN fx_daily USING (date)
    WHERE variacao_diaria_pct IS NOT NULL
    WINDOW fund AS (PARTITION BY cnpj_fundo)
), fits AS (
    SELECT cnpj_fundo, count(*) AS days, avg(y) AS y, avg(m) AS m, avg(d) AS d,
           regr_slope(y, m_alone) FILTER (is_solvable) AS beta_market,
           regr_slope(y, d_alone) FILTER (is_solvable) AS beta_fx
    FROM days GROUP BY cnpj_fundo HAVING count(*) >= 60
)
SELECT cnpj_fundo, days, y - beta_market * m - beta_fx * d AS intercept, beta_market, beta_fx
FROM fits
