-- Reference result of executive_summary, over the definitions in model_reference.sql.
SELECT hotel_id, hotel_name, count(DISTINCT stay_date) AS days_in_scope,
       CAST(sum(room_nights_sold) AS BIGINT) AS total_room_nights_sold,
       CAST(sum(room_revenue) AS DECIMAL(18,2)) AS total_room_revenue,
       CASE WHEN sum(room_nights_sold) > 0 THEN CAST(CAST((CASE WHEN (sum(room_revenue)) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(sum(room_revenue)) * 100 AS HUGEINT) + (sum(room_nights_sold))) // (2 * (sum(room_nights_sold)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS adr,
       CAST(CAST((CASE WHEN (sum(occupancy_pct)) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(sum(occupancy_pct)) * 100 AS HUGEINT) + (count(occupancy_pct))) // (2 * (count(occupancy_pct)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_occupancy_pct,
       CAST(CAST((CASE WHEN (sum(revpar)) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(sum(revpar)) * 100 AS HUGEINT) + (count(revpar))) // (2 * (count(revpar)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_revpar,
       min(stay_date) AS period_start, max(stay_date) AS period_end
FROM daily GROUP BY hotel_id, hotel_name
