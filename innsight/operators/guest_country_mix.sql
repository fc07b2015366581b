-- Reference result of guest_country_mix, over the definitions in model_reference.sql.
SELECT hotel_id, guest_country, reservations, guests, room_revenue,
       CAST(CAST((CASE WHEN (reservations * 100) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(reservations * 100) * 100 AS HUGEINT) + (total)) // (2 * (total))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS share_pct
FROM (SELECT *, sum(reservations) OVER (PARTITION BY hotel_id) AS total FROM (
    SELECT hotel_id, guest_country, count(*) AS reservations, CAST(sum(guest_count) AS BIGINT) AS guests,
           CAST(sum(room_revenue) AS DECIMAL(18,2)) AS room_revenue
    FROM fact WHERE is_cancelled = 0 GROUP BY 1, 2))
