-- Reference result of room_type_production, over the definitions in model_reference.sql.
SELECT hotel_id, room_type_code, rooms_sold, room_nights, room_revenue,
       CASE WHEN room_nights > 0 THEN CAST(CAST((CASE WHEN (room_revenue) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(room_revenue) * 100 AS HUGEINT) + (room_nights)) // (2 * (room_nights))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS avg_night_rate
FROM (
    SELECT l.hotel_id, l.room_type_code, count(*) AS rooms_sold, CAST(sum(coalesce(l.stay_nights, 0)) AS BIGINT) AS room_nights,
           CAST(round(sum(coalesce(l.price_amount, 0)), 2) AS DECIMAL(18,2)) AS room_revenue
    FROM loaded_lines l
    WHERE l.row_type = 'ROOM'
      AND EXISTS (SELECT 1 FROM fact f WHERE f.hotel_id = l.hotel_id AND f.reservation_id = l.reservation_id
                  AND f.source_system = 'WuBook' AND f.is_cancelled = 0)
    GROUP BY 1, 2
)
