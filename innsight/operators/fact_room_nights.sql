-- Reference result of fact_room_nights, over the definitions in model_reference.sql.
SELECT * FROM nights
