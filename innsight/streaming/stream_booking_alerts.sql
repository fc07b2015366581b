-- Reference result of stream_booking_alerts, over the definitions in model_reference.sql.
SELECT hotel_id, hour_start, bookings, cancellations, rooms_booked, rooms_cancelled, CASE WHEN greatest(rooms_booked, rooms_cancelled) >= 10 THEN 1 ELSE 0 END AS is_alert
FROM (SELECT hotel_id, date_trunc('hour', event_at) AS hour_start, count(*) FILTER (action = 'booked') AS bookings, count(*) FILTER (action = 'cancelled') AS cancellations,
             CAST(coalesce(sum(rooms) FILTER (action = 'booked'), 0) AS BIGINT) AS rooms_booked, CAST(coalesce(sum(rooms) FILTER (action = 'cancelled'), 0) AS BIGINT) AS rooms_cancelled
      FROM (SELECT DISTINCT * FROM web_bookings)
      WHERE action IN ('booked', 'cancelled') AND received_at < date_trunc('hour', event_at) + INTERVAL 3 HOUR GROUP BY 1, 2)
