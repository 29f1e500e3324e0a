-- uses: checked_report_lines
SELECT line_id, cnpj_fundo, dt_comptc, reason FROM checked_report_lines
