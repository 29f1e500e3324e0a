WITH RECURSIVE ties AS (
    SELECT cnpj_fundo, 'manager' || cpf_cnpj_gestor AS tie FROM fund_registry
    WHERE cpf_cnpj_gestor <> ''
    UNION ALL
    SELECT cnpj_fundo, 'director' || diretor FROM fund_registry WHERE diretor <> ''
    UNION ALL
    SELECT cnpj_fundo, 'itself' || cnpj_fundo FROM fund_registry
), reach(tie, lowest) AS (
    SELECT tie, min(cnpj_fundo) FROM ties GROUP BY tie
    UNION
    SELECT onward.tie, min(lowest)
    FROM reach JOIN ties USING (tie) JOIN ties onward USING (cnpj_fundo)
    GROUP BY onward.tie
), grouped AS (
    SELECT cnpj_fundo, min(lowest) AS group_id FROM ties JOIN reach USING (tie) GROUP BY 1
)
SELECT cnpj_fundo, group_id, count(*) OVER family AS group_funds,
       count(DISTINCT nullif(cpf_cnpj_gestor, '')) OVER family AS group_managers
FROM grouped JOIN fund_registry USING (cnpj_fundo)
WINDOW family AS (PARTITION BY group_id)
