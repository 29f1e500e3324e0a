-- uses: fund_daily
SELECT * FROM fund_daily
