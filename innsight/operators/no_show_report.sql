-- Reference result of no_show_report, over the definitions in model_reference.sql.
SELECT hotel_id, CAST(date_trunc('month', checkin_date) AS DATE) AS month, count(*) AS no_shows,
       CAST(sum(rooms_booked * stay_nights) AS BIGINT) AS room_nights_lost, CAST(sum(room_revenue) AS DECIMAL(18,2)) AS room_revenue_lost,
       CAST(sum(paid_amount) AS DECIMAL(18,2)) AS paid_amount
FROM fact WHERE reservation_status = 'No-show' GROUP BY 1, 2
