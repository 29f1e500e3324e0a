WITH sources AS (
    SELECT run, cnpj_fundo, dt_comptc, tp_fundo, vl_total, vl_quota, vl_patrim_liq, captc_dia,
           resg_dia, captc_dia - resg_dia AS captacao_liquida, nr_cotst
    FROM daily_reports
    JOIN (VALUES (1, TIMESTAMP '2024-07-01'), (2, TIMESTAMP '2024-10-01'),
                 (3, TIMESTAMP 'infinity')) AS runs(run, started_at) ON ingested_at < started_at
    QUALIFY row_number() OVER (PARTITION BY run, cnpj_fundo, dt_comptc ORDER BY report_id) = 1
), after_second AS (
    SELECT * FROM sources
    WHERE run = 1
       OR run = 2
          AND (dt_comptc < (SELECT max(dt_comptc) FROM sources WHERE run = 1) - 30) IS NOT TRUE
), after_third AS (
    SELECT * FROM after_second
    UNION ALL
    SELECT * FROM sources
    WHERE run = 3 AND (dt_comptc < (SELECT max(dt_comptc) FROM after_second) - 30) IS NOT TRUE
)
SELECT * EXCLUDE (run)
FROM after_third
QUALIFY run = max(run) OVER (PARTITION BY cnpj_fundo, dt_comptc)
