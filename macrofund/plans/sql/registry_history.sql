-- uses: clean_registry_lines
WITH states AS (
    SELECT * FROM clean_registry_lines
    QUALIFY line_id = max(line_id) OVER (PARTITION BY cnpj_fundo, received_at)
), versions AS (
    SELECT * FROM states
    WINDOW fund AS (PARTITION BY cnpj_fundo ORDER BY received_at)
    QUALIFY row_number() OVER fund = 1 OR sit IS DISTINCT FROM lag(sit) OVER fund
         OR gestor IS DISTINCT FROM lag(gestor) OVER fund
         OR classe IS DISTINCT FROM lag(classe) OVER fund
)
SELECT cnpj_fundo, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY cnpj_fundo ORDER BY received_at) AS valid_to,
       sit, gestor, classe
FROM versions
