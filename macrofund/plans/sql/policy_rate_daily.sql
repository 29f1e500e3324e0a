SELECT date, valor AS taxa_diaria,
       ((pow(1 + valor::DOUBLE / 100, 252) - 1) * 100)::DECIMAL(8, 4) AS taxa_anual,
       source_api
FROM selic_daily
