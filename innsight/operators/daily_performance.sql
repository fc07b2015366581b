-- Reference result of daily_performance, over the definitions in model_reference.sql.
SELECT * FROM daily
