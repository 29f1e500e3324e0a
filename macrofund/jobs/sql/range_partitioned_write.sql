-- uses: first_reports
SELECT CASE WHEN year(dt_comptc) BETWEEN 2000 AND 2020 THEN 'hist'
            WHEN year(dt_comptc) BETWEEN 2021 AND 2026 THEN year(dt_comptc)::VARCHAR
            ELSE 'none' END AS partition_name,
       count(*) AS row_count, count(DISTINCT cnpj_fundo) AS funds,
       min(dt_comptc) AS first_date, max(dt_comptc) AS last_date,
       sum(vl_patrim_liq) AS total_assets
FROM first_reports
GROUP BY ALL
