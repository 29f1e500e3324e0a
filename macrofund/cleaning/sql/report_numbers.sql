-- One row per well-formed number of a report line. Its value is null if it does not fit.
WITH texts AS (
    SELECT line_id, field,
           regexp_replace(raw, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS trimmed,
           CASE WHEN field = 'nr_cotst' THEN trimmed ELSE replace(trimmed, ',', '.') END AS text
    FROM report_lines
    UNPIVOT (raw FOR field IN (vl_total, vl_quota, vl_patrim_liq, captc_dia, resg_dia, nr_cotst))
)
SELECT line_id, field,
       CASE field
           WHEN 'nr_cotst' THEN TRY_CAST(trunc(TRY_CAST(text AS DOUBLE)) AS INT)
           WHEN 'vl_quota'
               THEN TRY_CAST(round(TRY_CAST(text AS DECIMAL(38, 20)), 8) AS DECIMAL(22, 8))
           ELSE TRY_CAST(round(TRY_CAST(text AS DECIMAL(38, 20)), 6) AS DECIMAL(22, 6))
       END AS value
FROM texts
WHERE regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
