-- Reference result of reservation_id_collisions, over the definitions in model_reference.sql.
SELECT reservation_id, count(*) AS pairs, count(DISTINCT hotel_id) AS hotels, count(DISTINCT source_system) AS sources
FROM stg GROUP BY reservation_id HAVING count(*) >= 2
