-- Reference result of guests_in_house_daily, over the definitions in model_reference.sql.
SELECT hotel_id, stay_date, count(DISTINCT (source_system, reservation_id)) AS reservations_in_house,
       CAST(sum(rooms_booked) AS BIGINT) AS rooms_occupied, CAST(sum(guest_count) AS BIGINT) AS guests,
       CAST(sum(adults) AS BIGINT) AS adults, CAST(sum(children) AS BIGINT) AS children
FROM nights WHERE is_cancelled = 0 GROUP BY 1, 2
