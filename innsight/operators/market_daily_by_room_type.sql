-- Reference result of market_daily_by_room_type, over the definitions in model_reference.sql.
SELECT stay_date, stay_date_key, hotel_id, source_system,
       coalesce((SELECT room_type_code FROM room_type_map WHERE room_type_label = room_type_raw), 'Unknown') AS room_type_code,
       coalesce((SELECT board_code FROM board_map WHERE board_label = board_raw), 'Unknown') AS board_code,
       CAST(CAST((2 * CAST(sum(price_amount) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS market_avg_price,
       min(price_amount) AS market_min_price, max(price_amount) AS market_max_price, count(DISTINCT competitor_name) AS competitors_count
FROM rates GROUP BY ALL
