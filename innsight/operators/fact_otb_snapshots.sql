-- Reference result of fact_otb_snapshots, over the definitions in model_reference.sql.
SELECT * FROM otb
