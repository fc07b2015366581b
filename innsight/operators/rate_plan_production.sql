-- Reference result of rate_plan_production, over the definitions in model_reference.sql.
SELECT hotel_id, rate_plan, reservations, room_nights, room_revenue,
       CASE WHEN room_nights > 0 THEN CAST(CAST((CASE WHEN (room_revenue) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(room_revenue) * 100 AS HUGEINT) + (room_nights)) // (2 * (room_nights))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS adr
FROM (SELECT hotel_id, rate_plan, count(DISTINCT (source_system, reservation_id)) AS reservations,
             CAST(sum(rooms_booked) AS BIGINT) AS room_nights, CAST(sum(night_revenue_total) AS DECIMAL(18,2)) AS room_revenue
      FROM nights WHERE is_cancelled = 0 GROUP BY 1, 2)
