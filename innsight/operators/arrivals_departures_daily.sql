-- Reference result of arrivals_departures_daily, over the definitions in model_reference.sql.
SELECT hotel_id, day, count(*) FILTER (WHERE kind = 'a') AS arrivals, count(*) FILTER (WHERE kind = 'd') AS departures,
       CAST(coalesce(sum(rooms_booked) FILTER (WHERE kind = 'a'), 0) AS BIGINT) AS arriving_rooms,
       CAST(coalesce(sum(rooms_booked) FILTER (WHERE kind = 'd'), 0) AS BIGINT) AS departing_rooms
FROM (SELECT hotel_id, checkin_date AS day, 'a' AS kind, rooms_booked FROM fact
      WHERE is_cancelled = 0 AND checkin_date IS NOT NULL AND checkout_date > checkin_date
      UNION ALL
      SELECT hotel_id, checkout_date AS day, 'd' AS kind, rooms_booked FROM fact
      WHERE is_cancelled = 0 AND checkin_date IS NOT NULL AND checkout_date > checkin_date)
GROUP BY 1, 2
