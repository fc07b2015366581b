-- Reference result of double_booked_guests, over the definitions in model_reference.sql.
-- A group starts on a check-in that no earlier stay of the guest covers.
SELECT hotel_id, guest AS guest_name, first_checkin, last_checkout, reservations, rooms_booked, room_revenue, reservation_ids
FROM (
    SELECT s.hotel_id, s.guest, b.begins AS first_checkin, max(s.checkout_date) AS last_checkout, count(*) AS reservations,
           sum(s.rooms_booked) AS rooms_booked, sum(s.room_revenue) AS room_revenue,
           string_agg(s.reservation_id, ',' ORDER BY s.reservation_id) AS reservation_ids
    FROM (SELECT *, lower(trim(guest_name)) AS guest FROM fact WHERE reservation_status IN ('Confirmed', 'Option') AND checkout_date > checkin_date AND trim(guest_name) <> '') s, LATERAL (SELECT max(f.checkin_date) AS begins FROM (SELECT *, lower(trim(guest_name)) AS guest FROM fact WHERE reservation_status IN ('Confirmed', 'Option') AND checkout_date > checkin_date AND trim(guest_name) <> '') f
        WHERE f.hotel_id = s.hotel_id AND f.guest = s.guest AND f.checkin_date <= s.checkin_date
          AND NOT EXISTS (SELECT 1 FROM (SELECT *, lower(trim(guest_name)) AS guest FROM fact WHERE reservation_status IN ('Confirmed', 'Option') AND checkout_date > checkin_date AND trim(guest_name) <> '') e WHERE e.hotel_id = f.hotel_id AND e.guest = f.guest
                          AND e.checkin_date < f.checkin_date AND e.checkout_date > f.checkin_date)) b
    GROUP BY 1, 2, 3)
WHERE reservations > 1
