-- Reference result of competitor_price_index_monthly, over the definitions in model_reference.sql.
SELECT hotel_id, competitor_name, month, observations,
       CAST(CAST((CASE WHEN (s) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(s) * 100 AS HUGEINT) + (observations)) // (2 * (observations))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_price,
       CAST(CAST((CASE WHEN (ms) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(ms) * 100 AS HUGEINT) + (mn)) // (2 * (mn))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS market_avg_price,
       CAST(CAST((CASE WHEN (s * 100 * mn * 100) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(s * 100 * mn * 100) * 100 AS HUGEINT) + (CAST(observations * ms * 100 AS HUGEINT))) // (2 * (CAST(observations * ms * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS price_index
FROM (SELECT *, sum(s) OVER (PARTITION BY hotel_id, month) AS ms, sum(observations) OVER (PARTITION BY hotel_id, month) AS mn
      FROM (SELECT hotel_id, competitor_name, CAST(date_trunc('month', stay_date) AS DATE) AS month, count(*) AS observations, sum(price_amount) AS s
            FROM rates WHERE stay_date IS NOT NULL GROUP BY 1, 2, 3))
