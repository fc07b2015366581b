-- Reference result of rate_shop_coverage, over the definitions in model_reference.sql.
SELECT hotel_id, shop_day, count(*) AS observations, count(price_amount) AS priced,
       count(DISTINCT nullif(trim(competitor_name), '')) AS competitors, count(DISTINCT stay_day) AS stay_dates
FROM (SELECT *, CASE WHEN regexp_matches(substr(shopper_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(substr(shopper_date, 1, 10) AS DATE) END AS shop_day,
             CASE WHEN regexp_matches(substr(stay_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(substr(stay_date, 1, 10) AS DATE) END AS stay_day
      FROM competitor_rates)
GROUP BY 1, 2
