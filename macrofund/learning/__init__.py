"""ML on fund and macro data: similarity, clustering, factor exposures, forecasts and anomalies."""
