-- uses: fund_monthly
SELECT * FROM fund_monthly WHERE meses_com_dados >= 6
