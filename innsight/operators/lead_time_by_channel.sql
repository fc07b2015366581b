-- Reference result of lead_time_by_channel, over the definitions in model_reference.sql.
SELECT hotel_id, channel_raw, count(*) AS reservations, CAST(CAST((CASE WHEN (sum(lead_time)) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(sum(lead_time)) * 100 AS HUGEINT) + (count(*))) // (2 * (count(*)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_lead_time,
       min(lead_time) AS min_lead_time, max(lead_time) AS max_lead_time
FROM fact WHERE is_cancelled = 0 AND lead_time IS NOT NULL GROUP BY 1, 2
