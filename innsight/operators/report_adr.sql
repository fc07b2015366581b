-- Reference result of report_adr, over the definitions in model_reference.sql.
SELECT CASE WHEN sum(nights) = 0 THEN NULL ELSE CAST(sum(room_revenue) AS DOUBLE) / CAST(sum(nights) AS DOUBLE) END AS adr FROM report_res WHERE status = 'Confirmed'
