-- uses: type_report_rows
SELECT *
FROM type_report_rows
QUALIFY line_id = min(line_id) OVER (PARTITION BY cnpj_fundo, dt_comptc)
