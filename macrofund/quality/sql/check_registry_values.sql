-- uses: normalize_null_tokens
WITH cells AS (
    SELECT *,
           CASE WHEN column_name LIKE '%cnpj%' THEN 18
                WHEN column_name IN ('tp_fundo', 'classe', 'classe_anbima') THEN 100
                WHEN column_name = 'sit' THEN 80
                WHEN column_name IN ('cd_cvm', 'condom') THEN 20
                WHEN column_name = 'pf_pj_gestor' THEN 2
                WHEN column_name IN ('fundo_cotas', 'fundo_exclusivo', 'trib_lprazo',
                                     'entid_invest', 'invest_cempr_exter') THEN 1
           END AS max_length,
           TRY_CAST(value AS DECIMAL(38, 20)) AS number
    FROM normalize_null_tokens UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (line_id))))
)
SELECT line_id, column_name,
       CASE WHEN length(value) > max_length THEN 'too_long'
            WHEN starts_with(column_name, 'dt_') THEN
                CASE WHEN NOT regexp_full_match(value, '\d{4}-\d\d-\d\d') OR value < '0001'
                          OR TRY_CAST(value AS DATE) IS NULL THEN 'bad_date' END
            WHEN column_name IN ('taxa_perfm', 'taxa_adm', 'vl_patrim_liq') THEN
                CASE WHEN NOT regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                         THEN 'bad_number'
                     WHEN number IS NULL OR abs(round(number, 6)) >= 10000000000000000
                          OR column_name <> 'vl_patrim_liq' AND abs(round(number, 4)) >= 1000000
                         THEN 'too_large' END
       END AS problem,
       value
FROM cells
WHERE problem IS NOT NULL
