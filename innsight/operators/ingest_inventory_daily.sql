-- Reference result of ingest_inventory_daily, over the definitions in model_reference.sql.
SELECT * FROM inventory_valid
