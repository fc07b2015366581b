-- Reference result of build_inventory_daily, over the definitions in model_reference.sql.
SELECT b.*, CASE WHEN i.hotel_id IS NULL THEN 'missing'
                 WHEN (b.total_units, b.ooo_units, b.blocked_units, b.closed_units, b.maintenance_units, b.available_units, b.is_open)
                    = (i.total_units, i.ooo_units, i.blocked_units, i.closed_units, i.maintenance_units, i.available_units, i.is_open)
                 THEN 'equal' ELSE 'different' END AS inventory_check
FROM (
    SELECT *, CAST(available_units > 0 AS INTEGER) AS is_open
    FROM (SELECT *, greatest(total_units - ooo_units - blocked_units - closed_units - maintenance_units, 0) AS available_units
          FROM (SELECT day AS inventory_date, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS inventory_date_key, h.hotel_id, h.hotel_name, h.total_units,
                       count(DISTINCT room_number) FILTER (WHERE lower(trim(reason)) = 'out of order') AS ooo_units,
                       count(DISTINCT room_number) FILTER (WHERE lower(trim(reason)) = 'blocked') AS blocked_units,
                       count(DISTINCT room_number) FILTER (WHERE lower(trim(reason)) = 'closed') AS closed_units,
                       count(DISTINCT room_number) FILTER (WHERE lower(trim(reason)) = 'maintenance') AS maintenance_units
                FROM (SELECT * EXCLUDE (n) FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY hotel_id) AS n FROM (SELECT DISTINCT * FROM hotel_master))) WHERE n = 1 AND hotel_name IS NOT NULL AND total_units IS NOT NULL) h
                CROSS JOIN (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d))
                LEFT JOIN room_outages o ON o.hotel_id = h.hotel_id AND o.first_day <= day AND coalesce(o.last_day, day) >= day
                GROUP BY ALL))) b
LEFT JOIN inventory_valid i ON i.hotel_id = b.hotel_id AND i.inventory_date = b.inventory_date
