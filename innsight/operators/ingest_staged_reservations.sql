-- Reference result of ingest_staged_reservations, over the definitions in model_reference.sql.
SELECT * FROM stg WHERE source_system <> 'WuBook'
