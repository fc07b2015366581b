-- Reference result of length_of_stay_distribution, over the definitions in model_reference.sql.
SELECT hotel_id, CAST(checkout_date - checkin_date AS INTEGER) AS los, count(*) AS reservations,
       CAST(sum(rooms_booked) AS BIGINT) AS rooms, CAST(sum(room_revenue) AS DECIMAL(18,2)) AS room_revenue
FROM fact WHERE is_cancelled = 0 AND checkin_date IS NOT NULL AND checkout_date IS NOT NULL GROUP BY 1, 2
