-- Reference result of dim_market, over the definitions in model_reference.sql.
SELECT DISTINCT channel_raw AS market_source, segment_raw AS market_segment FROM stg
