-- uses: clean_registry_lines
WITH snapshot AS (
    SELECT * FROM clean_registry_lines
    WHERE received_at = (SELECT max(received_at) FROM registry_lines)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY cnpj_fundo)
)
SELECT coalesce(o.cnpj_fundo, n.cnpj_fundo) AS cnpj_fundo,
       CASE WHEN o.cnpj_fundo IS NULL THEN 'new'
            WHEN n.cnpj_fundo IS NULL THEN 'absent'
            ELSE 'changed' END AS change_type,
       o.sit AS old_sit, n.sit AS new_sit, o.gestor AS old_gestor, n.gestor AS new_gestor,
       o.classe AS old_classe, n.classe AS new_classe
FROM fund_registry o FULL JOIN snapshot n ON o.cnpj_fundo = n.cnpj_fundo
WHERE o.cnpj_fundo IS DISTINCT FROM n.cnpj_fundo OR o.sit IS DISTINCT FROM n.sit
   OR o.gestor IS DISTINCT FROM n.gestor OR o.classe IS DISTINCT FROM n.classe
