-- Reference result of report_revenue_by_channel, over the definitions in model_reference.sql.
SELECT c.channel_name, CAST(sum(r.room_revenue) AS DECIMAL(18,2)) AS total_revenue FROM report_res r JOIN channel_map c ON r.channel_id = c.agency_label WHERE r.status = 'Confirmed' GROUP BY 1 ORDER BY 2 DESC, 1
