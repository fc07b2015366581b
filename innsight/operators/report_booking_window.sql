-- Reference result of report_booking_window, over the definitions in model_reference.sql.
SELECT CAST(arrival_date - booking_date AS INTEGER) AS booking_window_days, count(*) AS reservations_count FROM report_res WHERE status = 'Confirmed' GROUP BY 1 ORDER BY 1 NULLS FIRST
