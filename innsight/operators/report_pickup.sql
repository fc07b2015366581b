-- Reference result of report_pickup, over the definitions in model_reference.sql.
SELECT booking_date, CAST(sum(rooms) AS BIGINT) AS rooms_picked_up, CAST(sum(room_revenue) AS DECIMAL(18,2)) AS revenue_picked_up FROM report_res WHERE status = 'Confirmed' GROUP BY 1 ORDER BY 1 NULLS FIRST
