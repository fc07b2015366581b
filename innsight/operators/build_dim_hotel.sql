-- Reference result of build_dim_hotel, over the definitions in model_reference.sql.
SELECT * EXCLUDE (n) FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY hotel_id) AS n FROM (SELECT DISTINCT * FROM hotel_master))) WHERE n = 1 AND hotel_name IS NOT NULL AND total_units IS NOT NULL
