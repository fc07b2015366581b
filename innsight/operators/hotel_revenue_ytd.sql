-- Reference result of hotel_revenue_ytd, over the definitions in model_reference.sql.
SELECT hotel_id, stay_date, ytd_room_nights, ytd_room_revenue, ytd_available_units,
       CASE WHEN ytd_available_units > 0 THEN CAST(CAST((CASE WHEN (ytd_room_nights * 100) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(ytd_room_nights * 100) * 100 AS HUGEINT) + (ytd_available_units)) // (2 * (ytd_available_units))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS ytd_occupancy_pct,
       CASE WHEN ytd_room_nights > 0 THEN CAST(CAST((CASE WHEN (ytd_room_revenue) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(ytd_room_revenue) * 100 AS HUGEINT) + (ytd_room_nights)) // (2 * (ytd_room_nights))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS ytd_adr
FROM (SELECT hotel_id, stay_date,
             CAST(sum(room_nights_sold) OVER w AS BIGINT) AS ytd_room_nights,
             CAST(sum(room_revenue) OVER w AS DECIMAL(18,2)) AS ytd_room_revenue,
             CAST(sum(available_units) OVER w AS BIGINT) AS ytd_available_units
      FROM daily WINDOW w AS (PARTITION BY hotel_id, year(stay_date) ORDER BY stay_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
