-- Reference result of pricing_dashboard, over the definitions in model_reference.sql.
SELECT p.stay_date, p.hotel_id, p.hotel_name,
       ['Lunedi','Martedi','Mercoledi','Giovedi','Venerdi','Sabato','Domenica'][isodow(p.stay_date)] AS day_name_it,
       ['Gennaio','Febbraio','Marzo','Aprile','Maggio','Giugno','Luglio','Agosto','Settembre','Ottobre','Novembre','Dicembre'][month(p.stay_date)] AS month_name_it,
       CAST(strftime(p.stay_date, '%W') AS INTEGER) AS week_num, CASE WHEN isodow(p.stay_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       i.total_units, i.ooo_units, i.blocked_units, i.closed_units, i.maintenance_units, i.available_units, i.is_open,
       d.room_nights_sold, d.room_revenue, d.adr, d.occupancy_pct, d.revpar,
       p.pickup_rooms, p.pickup_revenue, p.days_to_arrival, p.current_adr, p.suggested_price,
       CAST(round(p.suggested_price - p.current_adr, 2) AS DECIMAL(18,2)) AS price_delta,
       CASE WHEN p.current_adr > 0 THEN CAST(CAST((CASE WHEN ((p.suggested_price - p.current_adr) * 10000) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs((p.suggested_price - p.current_adr) * 10000) * 100 AS HUGEINT) + (CAST(p.current_adr * 100 AS HUGEINT))) // (2 * (CAST(p.current_adr * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS price_delta_pct,
       p.confidence_level, p.total_score, p.explanation
FROM (
SELECT stay_date, hotel_id, hotel_name, current_adr, occupancy_pct, revpar, room_nights_sold, room_revenue,
       CAST(NULL AS DECIMAL(18,2)) AS market_avg_price, CAST(NULL AS DECIMAL(18,2)) AS market_min_price, CAST(NULL AS DECIMAL(18,2)) AS market_max_price,
       pickup_rooms, pickup_revenue, days_to_arrival, occ_score, market_score, pickup_score, lead_time_score, total_score,
       CAST(round(current_adr * CASE WHEN total_score >= 4 THEN 1.15 WHEN total_score = 3 THEN 1.10 WHEN total_score = 2 THEN 1.07
            WHEN total_score = 1 THEN 1.03 WHEN total_score = 0 THEN 1.00 WHEN total_score = -1 THEN 0.97 WHEN total_score = -2 THEN 0.93 ELSE 0.88 END, 2) AS DECIMAL(18,2)) AS suggested_price,
       CASE WHEN total_score >= 4 THEN 'High' WHEN total_score >= 1 THEN 'Medium' ELSE 'Low' END AS confidence_level,
       CASE WHEN total_score >= 4 THEN 'Strong demand and pickup: raise the rate firmly.'
            WHEN total_score >= 2 THEN 'Positive demand signals: raise the rate moderately.'
            WHEN total_score = 1 THEN 'Slightly favourable demand: a small increase is possible.'
            WHEN total_score = 0 THEN 'Balanced demand: hold the rate.'
            WHEN total_score >= -2 THEN 'Softer demand: consider a small reduction.'
            ELSE 'Weak demand or a short window with low occupancy: reduce the rate.' END AS explanation
FROM (SELECT *, occ_score + market_score + pickup_score + lead_time_score AS total_score FROM (
    SELECT d.stay_date, d.hotel_id, d.hotel_name, d.adr AS current_adr, d.occupancy_pct, d.revpar, d.room_nights_sold, d.room_revenue,
           coalesce(p.pickup_rooms_last_snapshot, 0) AS pickup_rooms,
           CAST(coalesce(p.pickup_revenue_last_snapshot, 0) AS DECIMAL(18,2)) AS pickup_revenue,
           CAST(trunc(date_diff('second', TIMESTAMP '2025-06-15 12:00:00', CAST(d.stay_date AS TIMESTAMP)) / 86400.0) AS INTEGER) AS days_to_arrival,
           CASE WHEN d.occupancy_pct >= 85 THEN 2 WHEN d.occupancy_pct >= 70 THEN 1 WHEN d.occupancy_pct < 40 THEN -2 WHEN d.occupancy_pct < 55 THEN -1 ELSE 0 END AS occ_score,
           0 AS market_score,
           CASE WHEN coalesce(p.pickup_rooms_last_snapshot, 0) >= 3 THEN 2 WHEN coalesce(p.pickup_rooms_last_snapshot, 0) > 0 THEN 1
                WHEN coalesce(p.pickup_rooms_last_snapshot, 0) < 0 THEN -1 ELSE 0 END AS pickup_score,
           CASE WHEN days_to_arrival <= 3 AND d.occupancy_pct >= 70 THEN 2 WHEN days_to_arrival <= 7 AND d.occupancy_pct >= 60 THEN 1
                WHEN days_to_arrival <= 3 AND d.occupancy_pct < 40 THEN -2 WHEN days_to_arrival <= 7 AND d.occupancy_pct < 50 THEN -1 ELSE 0 END AS lead_time_score
    FROM daily d LEFT JOIN pickup_sum p ON p.hotel_id = d.hotel_id AND p.stay_date = d.stay_date
))
) p
LEFT JOIN inventory_valid i ON i.hotel_id = p.hotel_id AND i.inventory_date = p.stay_date
LEFT JOIN daily d ON d.hotel_id = p.hotel_id AND d.stay_date = p.stay_date
