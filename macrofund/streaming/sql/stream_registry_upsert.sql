-- uses: clean_registry_lines, check_registry_values
WITH latest AS MATERIALIZED (
    SELECT *, min(received_at) OVER fund AS first_received_at
    FROM clean_registry_lines ANTI JOIN check_registry_values USING (line_id)
    WINDOW fund AS (PARTITION BY cnpj_fundo)
    QUALIFY line_id = max(line_id) OVER fund
)
SELECT * FROM fund_registry ANTI JOIN latest USING (cnpj_fundo)
UNION ALL BY NAME
SELECT
    latest.* EXCLUDE (line_id, received_at, first_received_at) REPLACE (
        dt_reg::DATE AS dt_reg,
        dt_const::DATE AS dt_const,
        dt_cancel::DATE AS dt_cancel,
        dt_ini_ativ::DATE AS dt_ini_ativ,
        dt_fim_ativ::DATE AS dt_fim_ativ,
        dt_ini_sit::DATE AS dt_ini_sit,
        dt_ini_exerc::DATE AS dt_ini_exerc,
        dt_fim_exerc::DATE AS dt_fim_exerc,
        dt_patrim_liq::DATE AS dt_patrim_liq,
        round(taxa_perfm::DECIMAL(38, 20), 4)::DECIMAL(10, 4) AS taxa_perfm,
        round(taxa_adm::DECIMAL(38, 20), 4)::DECIMAL(10, 4) AS taxa_adm,
        round(vl_patrim_liq::DECIMAL(38, 20), 6)::DECIMAL(22, 6) AS vl_patrim_liq
    ),
    coalesce(ingested_at, first_received_at) AS ingested_at,
    received_at AS updated_at
FROM latest LEFT JOIN (SELECT cnpj_fundo, ingested_at FROM fund_registry) USING (cnpj_fundo)
