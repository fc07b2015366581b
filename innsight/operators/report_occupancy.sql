-- Reference result of report_occupancy, over the definitions in model_reference.sql.
SELECT CASE WHEN sum(nights) = 0 THEN NULL ELSE CAST(sum(rooms) AS DOUBLE) / CAST(sum(nights) AS DOUBLE) END AS occupancy FROM report_res WHERE status = 'Confirmed'
