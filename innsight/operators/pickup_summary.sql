-- Reference result of pickup_summary, over the definitions in model_reference.sql.
SELECT * FROM pickup_sum
