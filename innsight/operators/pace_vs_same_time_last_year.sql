-- Reference result of pace_vs_same_time_last_year, over the definitions in model_reference.sql.
SELECT c.hotel_id, c.stay_date, c.days_out, coalesce(t.rooms_otb, 0) AS rooms_otb, coalesce(l.rooms_otb, 0) AS ly_rooms_otb,
       coalesce(t.rooms_otb, 0) - coalesce(l.rooms_otb, 0) AS rooms_diff,
       CAST(coalesce(t.revenue_otb, 0) AS DECIMAL(18,2)) AS revenue_otb, CAST(coalesce(l.revenue_otb, 0) AS DECIMAL(18,2)) AS ly_revenue_otb
FROM (SELECT hotel_id, stay_date, days_out FROM (SELECT s.hotel_id, s.stay_date, d.days_out, CAST(coalesce(sum(o.rooms_otb), 0) AS BIGINT) AS rooms_otb,
       CAST(coalesce(sum(o.revenue_otb), 0) AS DECIMAL(18,2)) AS revenue_otb
FROM (SELECT DISTINCT hotel_id, stay_date FROM otb) s
CROSS JOIN (VALUES (0), (7), (14), (30), (60), (90)) d(days_out)
LEFT JOIN otb o ON o.hotel_id = s.hotel_id AND o.stay_date = s.stay_date AND o.snapshot_date = s.stay_date - d.days_out
GROUP BY 1, 2, 3) UNION SELECT hotel_id, stay_date + 364, days_out FROM (SELECT s.hotel_id, s.stay_date, d.days_out, CAST(coalesce(sum(o.rooms_otb), 0) AS BIGINT) AS rooms_otb,
       CAST(coalesce(sum(o.revenue_otb), 0) AS DECIMAL(18,2)) AS revenue_otb
FROM (SELECT DISTINCT hotel_id, stay_date FROM otb) s
CROSS JOIN (VALUES (0), (7), (14), (30), (60), (90)) d(days_out)
LEFT JOIN otb o ON o.hotel_id = s.hotel_id AND o.stay_date = s.stay_date AND o.snapshot_date = s.stay_date - d.days_out
GROUP BY 1, 2, 3)) c
LEFT JOIN (SELECT s.hotel_id, s.stay_date, d.days_out, CAST(coalesce(sum(o.rooms_otb), 0) AS BIGINT) AS rooms_otb,
       CAST(coalesce(sum(o.revenue_otb), 0) AS DECIMAL(18,2)) AS revenue_otb
FROM (SELECT DISTINCT hotel_id, stay_date FROM otb) s
CROSS JOIN (VALUES (0), (7), (14), (30), (60), (90)) d(days_out)
LEFT JOIN otb o ON o.hotel_id = s.hotel_id AND o.stay_date = s.stay_date AND o.snapshot_date = s.stay_date - d.days_out
GROUP BY 1, 2, 3) t ON t.hotel_id = c.hotel_id AND t.stay_date = c.stay_date AND t.days_out = c.days_out
LEFT JOIN (SELECT s.hotel_id, s.stay_date, d.days_out, CAST(coalesce(sum(o.rooms_otb), 0) AS BIGINT) AS rooms_otb,
       CAST(coalesce(sum(o.revenue_otb), 0) AS DECIMAL(18,2)) AS revenue_otb
FROM (SELECT DISTINCT hotel_id, stay_date FROM otb) s
CROSS JOIN (VALUES (0), (7), (14), (30), (60), (90)) d(days_out)
LEFT JOIN otb o ON o.hotel_id = s.hotel_id AND o.stay_date = s.stay_date AND o.snapshot_date = s.stay_date - d.days_out
GROUP BY 1, 2, 3) l ON l.hotel_id = c.hotel_id AND l.stay_date = c.stay_date - 364 AND l.days_out = c.days_out
WHERE coalesce(t.rooms_otb, 0) <> 0 OR coalesce(l.rooms_otb, 0) <> 0
