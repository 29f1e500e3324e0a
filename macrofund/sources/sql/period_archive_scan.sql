WITH needed AS (
    SELECT strftime(start, 'HIST/inf_diario_fi_%Y.zip') AS archive_name, start::DATE AS period_start
    FROM generate_series(DATE '2000-01-01', DATE '2020-01-01', INTERVAL 1 YEAR) AS years(start)
    UNION ALL
    SELECT strftime(start, 'inf_diario_fi_%Y%m.zip'), start::DATE
    FROM generate_series(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS months(start)
)
SELECT archive_name, period_start, count(archive_id) AS archives,
       sum(octet_length(coalesce(content, ''::BLOB)))::BIGINT AS total_bytes,
       CASE WHEN count(archive_id) = 0 THEN 'missing' ELSE 'present' END AS status
FROM needed LEFT JOIN report_archives ON ends_with(source_url, '/' || archive_name)
GROUP BY 1, 2
