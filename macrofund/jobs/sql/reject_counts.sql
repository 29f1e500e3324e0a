-- uses: checked_report_lines
SELECT source_url, count(*) AS total_lines, count(reason) AS discarded,
       count(*) FILTER (reason = 'bad_id') AS bad_id,
       count(*) FILTER (reason = 'bad_date') AS bad_date
FROM checked_report_lines
GROUP BY ALL
