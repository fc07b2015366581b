-- Reference result of bookings_by_day_and_channel, over the definitions in model_reference.sql.
SELECT hotel_id, booking_date, channel_raw, count(*) AS new_reservations, CAST(sum(rooms_booked) AS BIGINT) AS new_rooms,
       CAST(sum(room_revenue) AS DECIMAL(18,2)) AS new_room_revenue, CAST(sum(is_cancelled) AS BIGINT) AS cancelled_since
FROM fact WHERE booking_date IS NOT NULL GROUP BY 1, 2, 3
