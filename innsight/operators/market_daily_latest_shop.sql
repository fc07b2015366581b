-- Reference result of market_daily_latest_shop, over the definitions in model_reference.sql.
SELECT hotel_id, stay_date, CAST(CAST((CASE WHEN (sum(price_amount)) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(sum(price_amount)) * 100 AS HUGEINT) + (count(*))) // (2 * (count(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS market_avg_price,
       min(price_amount) AS market_min_price, max(price_amount) AS market_max_price, count(*) AS competitors_count
FROM (SELECT hotel_id, stay_date, competitor_name, shopper_date, min(price_amount) AS price_amount, count(*) AS observations_on_date
  FROM (SELECT *, max(shopper_date) OVER (PARTITION BY hotel_id, stay_date, competitor_name) AS last_shop
        FROM rates WHERE shopper_date IS NOT NULL AND stay_date IS NOT NULL)
  WHERE shopper_date = last_shop GROUP BY 1, 2, 3, 4) GROUP BY 1, 2
