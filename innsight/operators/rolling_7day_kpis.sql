-- Reference result of rolling_7day_kpis, over the definitions in model_reference.sql.
SELECT hotel_id, stay_date, days_in_window, room_nights_7d, room_revenue_7d, available_units_7d,
       CASE WHEN available_units_7d > 0 THEN CAST(CAST((CASE WHEN (room_nights_7d * 100) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(room_nights_7d * 100) * 100 AS HUGEINT) + (available_units_7d)) // (2 * (available_units_7d))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS occupancy_pct_7d,
       CASE WHEN room_nights_7d > 0 THEN CAST(CAST((CASE WHEN (room_revenue_7d) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(room_revenue_7d) * 100 AS HUGEINT) + (room_nights_7d)) // (2 * (room_nights_7d))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS adr_7d,
       CASE WHEN available_units_7d > 0 THEN CAST(CAST((CASE WHEN (room_revenue_7d) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(room_revenue_7d) * 100 AS HUGEINT) + (available_units_7d)) // (2 * (available_units_7d))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS revpar_7d
FROM (SELECT hotel_id, stay_date, count(*) OVER w AS days_in_window,
             CAST(sum(room_nights_sold) OVER w AS BIGINT) AS room_nights_7d,
             CAST(sum(room_revenue) OVER w AS DECIMAL(18,2)) AS room_revenue_7d,
             CAST(sum(available_units) OVER w AS BIGINT) AS available_units_7d
      FROM daily WINDOW w AS (PARTITION BY hotel_id ORDER BY stay_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))
