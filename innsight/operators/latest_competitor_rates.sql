-- Reference result of latest_competitor_rates, over the definitions in model_reference.sql.
SELECT * FROM (SELECT hotel_id, stay_date, competitor_name, shopper_date, min(price_amount) AS price_amount, count(*) AS observations_on_date
  FROM (SELECT *, max(shopper_date) OVER (PARTITION BY hotel_id, stay_date, competitor_name) AS last_shop
        FROM rates WHERE shopper_date IS NOT NULL AND stay_date IS NOT NULL)
  WHERE shopper_date = last_shop GROUP BY 1, 2, 3, 4)
