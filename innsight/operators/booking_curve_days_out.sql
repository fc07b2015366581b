-- Reference result of booking_curve_days_out, over the definitions in model_reference.sql.
SELECT s.hotel_id, s.stay_date, d.days_out, CAST(coalesce(sum(o.rooms_otb), 0) AS BIGINT) AS rooms_otb,
       CAST(coalesce(sum(o.revenue_otb), 0) AS DECIMAL(18,2)) AS revenue_otb
FROM (SELECT DISTINCT hotel_id, stay_date FROM otb) s
CROSS JOIN (VALUES (0), (1), (3), (7), (14), (30), (60), (90)) d(days_out)
LEFT JOIN otb o ON o.hotel_id = s.hotel_id AND o.stay_date = s.stay_date AND o.snapshot_date = s.stay_date - d.days_out
GROUP BY 1, 2, 3
