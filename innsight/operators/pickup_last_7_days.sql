-- Reference result of pickup_last_7_days, over the definitions in model_reference.sql.
SELECT hotel_id, stay_date,
       CAST(coalesce(sum(pickup_rooms) FILTER (WHERE snapshot_date > DATE '2025-06-08' AND snapshot_date <= DATE '2025-06-15'), 0) AS BIGINT) AS pickup_rooms_7d,
       CAST(round(coalesce(sum(pickup_revenue) FILTER (WHERE snapshot_date > DATE '2025-06-08' AND snapshot_date <= DATE '2025-06-15'), 0), 2) AS DECIMAL(18,2)) AS pickup_revenue_7d,
       CAST(coalesce(sum(rooms_otb_today) FILTER (WHERE snapshot_date = DATE '2025-06-15'), 0) AS BIGINT) AS rooms_otb_as_of,
       CAST(coalesce(sum(revenue_otb_today) FILTER (WHERE snapshot_date = DATE '2025-06-15'), 0) AS DECIMAL(18,2)) AS revenue_otb_as_of
FROM pickup WHERE stay_date >= DATE '2025-06-15'
GROUP BY 1, 2 HAVING min(snapshot_date) <= DATE '2025-06-15'
