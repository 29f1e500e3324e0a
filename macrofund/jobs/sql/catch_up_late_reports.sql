-- uses: fund_reports, incremental_lookback_merge
SELECT * FROM fund_reports ANTI JOIN incremental_lookback_merge USING (cnpj_fundo, dt_comptc)
