-- Reference result of unusual_pickup_days, over the definitions in model_reference.sql.
SELECT hotel_id, day, pickup_rooms, CAST(median_rooms AS DECIMAL(18,2)) AS median_rooms, CAST(deviation AS DECIMAL(18,2)) AS deviation,
       CASE WHEN abs(pickup_rooms - median_rooms) > 5 * greatest(deviation, 1) THEN 1 ELSE 0 END AS is_unusual
FROM (SELECT hotel_id, day, any_value(rooms) AS pickup_rooms, any_value(median_rooms) AS median_rooms, median(abs(earlier - median_rooms)) AS deviation
      FROM (SELECT d.hotel_id, d.day, d.rooms, e.rooms AS earlier, median(e.rooms) OVER (PARTITION BY d.hotel_id, d.day) AS median_rooms
            FROM (SELECT c.*, CAST(coalesce(p.rooms, 0) AS BIGINT) AS rooms FROM (SELECT hotel_id, first_day, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM (SELECT hotel_id, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day FROM pickup GROUP BY hotel_id)) c
                  LEFT JOIN (SELECT hotel_id, snapshot_date AS day, sum(pickup_rooms) AS rooms FROM pickup GROUP BY ALL) p USING (hotel_id, day)) d JOIN (SELECT c.*, CAST(coalesce(p.rooms, 0) AS BIGINT) AS rooms FROM (SELECT hotel_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM (SELECT hotel_id, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day FROM pickup GROUP BY hotel_id)) c
                  LEFT JOIN (SELECT hotel_id, snapshot_date AS day, sum(pickup_rooms) AS rooms FROM pickup GROUP BY ALL) p USING (hotel_id, day)) e ON e.hotel_id = d.hotel_id AND d.day - e.day IN (7, 14, 21, 28, 35, 42, 49, 56, 63, 70, 77, 84)
            WHERE d.day >= d.first_day + 84)
      GROUP BY hotel_id, day)
