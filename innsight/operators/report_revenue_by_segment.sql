-- Reference result of report_revenue_by_segment, over the definitions in model_reference.sql.
SELECT s.segment_name, CAST(sum(r.room_revenue) AS DECIMAL(18,2)) AS total_revenue FROM report_res r JOIN segment_map s ON r.segment_id = s.segment_code WHERE r.status = 'Confirmed' GROUP BY 1 ORDER BY 2 DESC, 1
