-- Reference result of rate_position_daily, over the definitions in model_reference.sql.
SELECT d.hotel_id, d.stay_date, d.adr, count(*) AS competitors,
       count(*) FILTER (WHERE l.price_amount < d.adr) AS cheaper_competitors,
       1 + count(*) FILTER (WHERE l.price_amount < d.adr) AS price_rank,
       CAST(CAST((CASE WHEN (d.adr * count(*) * 100 * 100) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(d.adr * count(*) * 100 * 100) * 100 AS HUGEINT) + (CAST(sum(l.price_amount) * 100 AS HUGEINT))) // (2 * (CAST(sum(l.price_amount) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS price_index
FROM daily d JOIN (SELECT hotel_id, stay_date, competitor_name, shopper_date, min(price_amount) AS price_amount, count(*) AS observations_on_date
  FROM (SELECT *, max(shopper_date) OVER (PARTITION BY hotel_id, stay_date, competitor_name) AS last_shop
        FROM rates WHERE shopper_date IS NOT NULL AND stay_date IS NOT NULL)
  WHERE shopper_date = last_shop GROUP BY 1, 2, 3, 4) l ON l.hotel_id = d.hotel_id AND l.stay_date = d.stay_date
WHERE d.adr > 0 GROUP BY d.hotel_id, d.stay_date, d.adr
