-- Reference result of export_lines_typed, over the definitions in model_reference.sql.
SELECT * FROM typed
