-- Reference result of report_reservations, over the definitions in model_reference.sql.
SELECT * FROM report_res
