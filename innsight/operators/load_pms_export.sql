-- Reference result of load_pms_export, over the definitions in model_reference.sql.
SELECT * FROM export_stg
