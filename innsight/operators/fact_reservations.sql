-- Reference result of fact_reservations, over the definitions in model_reference.sql.
SELECT * FROM fact
