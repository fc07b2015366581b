-- Reference result of channel_production_monthly, over the definitions in model_reference.sql.
SELECT hotel_id, month, channel_raw, room_nights, room_revenue, reservations,
       CASE WHEN room_nights > 0 THEN CAST(CAST((CASE WHEN (room_revenue) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(room_revenue) * 100 AS HUGEINT) + (room_nights)) // (2 * (room_nights))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS adr,
       CASE WHEN month_revenue > 0 THEN CAST(CAST((CASE WHEN (room_revenue * 10000) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(room_revenue * 10000) * 100 AS HUGEINT) + (CAST(month_revenue * 100 AS HUGEINT))) // (2 * (CAST(month_revenue * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS revenue_share_pct
FROM (SELECT *, sum(room_revenue) OVER (PARTITION BY hotel_id, month) AS month_revenue FROM (
    SELECT hotel_id, CAST(date_trunc('month', stay_date) AS DATE) AS month, channel_raw,
           CAST(sum(rooms_booked) AS BIGINT) AS room_nights, CAST(sum(night_revenue_total) AS DECIMAL(18,2)) AS room_revenue,
           count(DISTINCT (source_system, reservation_id)) AS reservations
    FROM nights WHERE is_cancelled = 0 GROUP BY 1, 2, 3))
