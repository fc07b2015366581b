-- Reference result of report_lead_time, over the definitions in model_reference.sql.
SELECT avg(CAST(arrival_date - booking_date AS DOUBLE)) AS avg_lead_time FROM report_res WHERE status = 'Confirmed'
