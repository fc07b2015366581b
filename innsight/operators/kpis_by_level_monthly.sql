-- Reference result of kpis_by_level_monthly, over the definitions in model_reference.sql.
SELECT level, country, region, hotel_id, month, hotels, available_units_sum, room_nights_sold, room_revenue,
       CASE WHEN room_nights_sold > 0 THEN CAST(CAST((CASE WHEN (room_revenue) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(room_revenue) * 100 AS HUGEINT) + (room_nights_sold)) // (2 * (room_nights_sold))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS adr,
       CASE WHEN available_units_sum > 0 THEN CAST(CAST((CASE WHEN (room_nights_sold * 100) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(room_nights_sold * 100) * 100 AS HUGEINT) + (available_units_sum)) // (2 * (available_units_sum))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS occupancy_pct,
       CASE WHEN available_units_sum > 0 THEN CAST(CAST((CASE WHEN (room_revenue) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(room_revenue) * 100 AS HUGEINT) + (available_units_sum)) // (2 * (available_units_sum))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS revpar
FROM (SELECT l.level, CASE WHEN l.depth >= 1 THEN h.country END AS country, CASE WHEN l.depth >= 2 THEN h.region END AS region,
             CASE WHEN l.depth >= 3 THEN d.hotel_id END AS hotel_id, CAST(date_trunc('month', d.stay_date) AS DATE) AS month,
             count(DISTINCT d.hotel_id) AS hotels, CAST(sum(d.available_units) AS BIGINT) AS available_units_sum,
             CAST(sum(d.room_nights_sold) AS BIGINT) AS room_nights_sold, CAST(sum(d.room_revenue) AS DECIMAL(18,2)) AS room_revenue
      FROM daily d
      LEFT JOIN (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY hotel_id) AS n FROM (SELECT DISTINCT * FROM hotel_master))
                 WHERE n = 1 AND hotel_name IS NOT NULL AND total_units IS NOT NULL) h ON h.hotel_id = d.hotel_id
      CROSS JOIN (VALUES ('portfolio', 0), ('country', 1), ('region', 2), ('hotel', 3)) l(level, depth)
      GROUP BY 1, 2, 3, 4, 5)
