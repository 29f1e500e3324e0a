SELECT *,
       CASE WHEN cnpj_fundo NOT IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null', 'None')
            THEN regexp_replace(cnpj_fundo, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
       END AS fund,
       CASE WHEN regexp_full_match(dt_comptc, '\d{4}-\d\d-\d\d') AND dt_comptc >= '0001'
            THEN TRY_CAST(dt_comptc AS DATE)
       END AS day,
       CASE WHEN tp_fundo NOT IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null', 'None')
            THEN tp_fundo
       END AS fund_type,
       CASE WHEN coalesce(fund, '') = '' THEN 'bad_id'
            WHEN day IS NULL THEN 'bad_date'
       END AS reason
FROM report_lines
