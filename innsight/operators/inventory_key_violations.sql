-- Reference result of inventory_key_violations, over the definitions in model_reference.sql.
SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY hotel_id, inventory_date) AS rows_for_key FROM inventory_distinct
) WHERE rows_for_key > 1
