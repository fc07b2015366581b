-- Reference result of market_daily, over the definitions in model_reference.sql.
SELECT * FROM market
