-- Reference result of hotel_master_violations, over the definitions in model_reference.sql.
SELECT * EXCLUDE (n), CASE WHEN n > 1 THEN 'duplicate_id' WHEN hotel_name IS NULL THEN 'missing_name' ELSE 'missing_units' END AS reason
FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY hotel_id) AS n FROM (SELECT DISTINCT * FROM hotel_master))) WHERE n > 1 OR hotel_name IS NULL OR total_units IS NULL
