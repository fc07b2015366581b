-- Reference result of pickup_daily, over the definitions in model_reference.sql.
SELECT * FROM pickup
