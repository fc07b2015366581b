-- Reference result of market_price_at_booking, over the definitions in model_reference.sql.
SELECT hotel_id, source_system, reservation_id, stay_date, booking_date, own_price, competitors_count, last_shop_date, market_price,
       CAST(own_price - market_price AS DECIMAL(18,2)) AS price_gap
FROM (SELECT hotel_id, source_system, reservation_id, stay_date, booking_date, own_price, count(price) AS competitors_count, max(shopper_date) AS last_shop_date,
             CASE WHEN count(price) > 0 THEN CAST(CAST((CASE WHEN (sum(price)) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(sum(price)) * 100 AS HUGEINT) + (count(price))) // (2 * (count(price)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS market_price
      FROM (SELECT n.hotel_id, n.source_system, n.reservation_id, n.stay_date, n.booking_date, n.night_revenue_per_unit AS own_price, r.shopper_date, r.price,
                   row_number() OVER (PARTITION BY n.hotel_id, n.source_system, n.reservation_id, n.stay_date, r.competitor_name ORDER BY r.shopper_date DESC) AS place
            FROM nights n LEFT JOIN (SELECT hotel_id, stay_date, competitor_name, shopper_date, min(price_amount) AS price FROM rates GROUP BY ALL) r
              ON r.hotel_id = n.hotel_id AND r.stay_date = n.stay_date AND r.shopper_date <= n.booking_date
            WHERE n.is_cancelled = 0 AND n.booking_date IS NOT NULL)
      WHERE place = 1 GROUP BY 1, 2, 3, 4, 5, 6)
