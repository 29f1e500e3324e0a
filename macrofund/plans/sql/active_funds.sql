SELECT cnpj_fundo, tp_fundo, denom_social, sit, classe, classe_anbima, publico_alvo,
       fundo_exclusivo, taxa_adm, taxa_perfm, dt_ini_ativ, dt_fim_ativ, admin, gestor
FROM fund_registry
WHERE sit IN ('EM FUNCIONAMENTO NORMAL', 'LIQUIDAÇÃO')
