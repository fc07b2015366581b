-- Reference result of monthly_hotel_kpis, over the definitions in model_reference.sql.
SELECT hotel_id, month, days, available_units_sum, room_nights_sold, room_revenue,
       CASE WHEN room_nights_sold > 0 THEN CAST(CAST((CASE WHEN (room_revenue) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(room_revenue) * 100 AS HUGEINT) + (room_nights_sold)) // (2 * (room_nights_sold))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS adr,
       CASE WHEN available_units_sum > 0 THEN CAST(CAST((CASE WHEN (room_nights_sold * 100) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(room_nights_sold * 100) * 100 AS HUGEINT) + (available_units_sum)) // (2 * (available_units_sum))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS occupancy_pct,
       CASE WHEN available_units_sum > 0 THEN CAST(CAST((CASE WHEN (room_revenue) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(room_revenue) * 100 AS HUGEINT) + (available_units_sum)) // (2 * (available_units_sum))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS revpar
FROM (SELECT hotel_id, date_trunc('month', stay_date)::DATE AS month, count(*) AS days,
             CAST(sum(available_units) AS BIGINT) AS available_units_sum, CAST(sum(room_nights_sold) AS BIGINT) AS room_nights_sold,
             CAST(sum(room_revenue) AS DECIMAL(18,2)) AS room_revenue
      FROM daily GROUP BY 1, 2)
