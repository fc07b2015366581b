-- Reference result of forward_otb_occupancy, over the definitions in model_reference.sql.
SELECT i.hotel_id, i.inventory_date AS stay_date, i.available_units,
       CAST(coalesce(o.rooms, 0) AS BIGINT) AS rooms_otb, CAST(coalesce(o.revenue, 0) AS DECIMAL(18,2)) AS revenue_otb,
       CASE WHEN i.available_units > 0 THEN CAST(CAST((CASE WHEN (coalesce(o.rooms, 0) * 100) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(coalesce(o.rooms, 0) * 100) * 100 AS HUGEINT) + (i.available_units)) // (2 * (i.available_units))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS otb_occupancy_pct
FROM inventory_valid i
LEFT JOIN (SELECT hotel_id, stay_date, sum(rooms_otb) AS rooms, sum(revenue_otb) AS revenue FROM otb
           WHERE snapshot_date = DATE '2025-06-15' GROUP BY 1, 2) o
  ON o.hotel_id = i.hotel_id AND o.stay_date = i.inventory_date
WHERE i.inventory_date BETWEEN DATE '2025-06-15' AND DATE '2025-09-12'
