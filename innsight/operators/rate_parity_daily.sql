-- Reference result of rate_parity_daily, over the definitions in model_reference.sql.
SELECT hotel_id, stay_date, competitor_name, shopper_date, own_price, l.price_amount AS competitor_price,
       l.price_amount - own_price AS price_gap, CAST(l.price_amount < own_price AS INTEGER) AS is_undercut
FROM (SELECT hotel_id, stay_date, CAST(round(price_amount, 2) AS DECIMAL(18,2)) AS own_price
      FROM (SELECT *, row_number() OVER (PARTITION BY hotel_id, stay_date ORDER BY published_at DESC) AS age FROM published_rates)
      WHERE age = 1 AND price_amount IS NOT NULL)
JOIN (SELECT hotel_id, stay_date, competitor_name, shopper_date, min(price_amount) AS price_amount
      FROM (SELECT *, max(shopper_date) OVER (PARTITION BY hotel_id, stay_date, competitor_name) AS last_shop
            FROM rates WHERE shopper_date IS NOT NULL AND stay_date IS NOT NULL)
      WHERE shopper_date = last_shop GROUP BY 1, 2, 3, 4) l USING (hotel_id, stay_date)
