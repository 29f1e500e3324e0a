-- uses: checked_report_lines
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS total_lines,
       count(*) FILTER (reason = 'bad_id') AS bad_id,
       count(*) FILTER (reason = 'bad_date') AS bad_date,
       count(reason) * 50 > count(*) AS alert
FROM checked_report_lines
GROUP BY 1
