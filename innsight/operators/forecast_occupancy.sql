-- Reference result of forecast_occupancy, over the definitions in model_reference.sql.
SELECT hotel_id, stay_date, available_units, rooms_otb, reference_days, expected_pickup, rooms_otb + expected_pickup AS forecast_rooms,
       CASE WHEN available_units > 0
            THEN CAST((2 * CAST((rooms_otb + expected_pickup) * 100 AS HUGEINT) * 100 + available_units) // (2 * available_units) AS DECIMAL(38,0)) * 0.01
            ELSE 0 END AS forecast_occupancy_pct
FROM (
    SELECT i.hotel_id, i.inventory_date AS stay_date, i.available_units, coalesce(any_value(now.rooms), 0) AS rooms_otb,
           count(r.inventory_date) AS reference_days,
           CASE WHEN count(r.inventory_date) > 0
                THEN CAST((200 * CAST(sum(coalesce(final.rooms, 0) - coalesce(early.rooms, 0)) AS HUGEINT) + count(r.inventory_date))
                          // (2 * count(r.inventory_date)) AS DECIMAL(38,0)) * 0.01 ELSE 0 END AS expected_pickup
    FROM inventory_valid i
    LEFT JOIN inventory_valid r ON r.hotel_id = i.hotel_id AND r.is_open = 1 AND r.inventory_date < DATE '2025-06-15'
         AND isodow(r.inventory_date) = isodow(i.inventory_date)
    LEFT JOIN (SELECT hotel_id, stay_date, snapshot_date, sum(rooms_otb) AS rooms FROM otb GROUP BY ALL) now ON now.hotel_id = i.hotel_id AND now.stay_date = i.inventory_date AND now.snapshot_date = DATE '2025-06-15'
    LEFT JOIN (SELECT hotel_id, stay_date, snapshot_date, sum(rooms_otb) AS rooms FROM otb GROUP BY ALL) final ON final.hotel_id = r.hotel_id AND final.stay_date = r.inventory_date AND final.snapshot_date = r.inventory_date
    LEFT JOIN (SELECT hotel_id, stay_date, snapshot_date, sum(rooms_otb) AS rooms FROM otb GROUP BY ALL) early ON early.hotel_id = r.hotel_id AND early.stay_date = r.inventory_date
         AND early.snapshot_date = r.inventory_date - CAST(i.inventory_date - DATE '2025-06-15' AS INTEGER)
    WHERE i.inventory_date BETWEEN DATE '2025-06-15' AND DATE '2025-09-12'
    GROUP BY i.hotel_id, i.inventory_date, i.available_units)
