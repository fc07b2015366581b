-- Reference result of stg_reservations, over the definitions in model_reference.sql.
SELECT * FROM stg
