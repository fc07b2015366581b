-- Reference result of ingest_competitor_rates, over the definitions in model_reference.sql.
SELECT * FROM rates
