WITH nulled AS (
    SELECT line_id, received_at, source_url,
           CASE WHEN COLUMNS(* EXCLUDE (line_id, received_at, source_url))
                     NOT IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null', 'None')
                THEN COLUMNS(* EXCLUDE (line_id, received_at, source_url)) END
    FROM registry_lines
), trimmed AS (
    SELECT * REPLACE (
        regexp_replace(cnpj_fundo, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS cnpj_fundo
    )
    FROM nulled
)
SELECT * FROM trimmed WHERE cnpj_fundo <> ''
