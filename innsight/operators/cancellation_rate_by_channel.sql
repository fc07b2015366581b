-- Reference result of cancellation_rate_by_channel, over the definitions in model_reference.sql.
SELECT hotel_id, channel_raw, reservations, cancelled,
       CASE WHEN reservations > 0 THEN CAST(CAST((CASE WHEN (cancelled * 100) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(cancelled * 100) * 100 AS HUGEINT) + (reservations)) // (2 * (reservations))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS cancellation_rate_pct, lost_room_revenue
FROM (SELECT hotel_id, channel_raw, count(*) AS reservations, CAST(sum(is_cancelled) AS BIGINT) AS cancelled,
             CAST(coalesce(sum(room_revenue) FILTER (WHERE is_cancelled = 1), 0) AS DECIMAL(18,2)) AS lost_room_revenue
      FROM fact GROUP BY 1, 2)
