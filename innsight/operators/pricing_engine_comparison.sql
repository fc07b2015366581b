-- Reference result of pricing_engine_comparison, over the definitions in model_reference.sql.
SELECT a.hotel_id, a.stay_date, a.current_adr, a.suggested_price AS market_rule_price, b.suggested_price AS demand_score_price,
       CAST(round(b.suggested_price - a.suggested_price, 2) AS DECIMAL(18,2)) AS difference,
       CASE WHEN sign(a.suggested_price - a.current_adr) = sign(b.suggested_price - a.current_adr) THEN 1 ELSE 0 END AS same_direction
FROM (SELECT d.stay_date, d.hotel_id, d.occupancy_pct, d.adr AS current_adr, d.adr AS base_price,
       m.market_avg_price, m.market_min_price, m.market_max_price,
       CAST(d.adr * CASE WHEN d.occupancy_pct < 40 THEN 0.90 WHEN d.occupancy_pct <= 70 THEN 1.00 ELSE 1.10 END AS DECIMAL(18,4)) AS occ_adjusted_price,
       CAST(d.adr * CASE
            WHEN d.adr > m.market_avg_price THEN CASE WHEN d.occupancy_pct < 40 THEN 0.85 WHEN d.occupancy_pct <= 70 THEN 0.95 ELSE 1.05 END
            WHEN d.adr < m.market_avg_price THEN CASE WHEN d.occupancy_pct > 70 THEN 1.15 ELSE 1.05 END
            ELSE 1.00 END AS DECIMAL(18,4)) AS suggested_price,
       CASE WHEN d.occupancy_pct < 40 THEN 'Low' WHEN d.occupancy_pct <= 70 THEN 'Medium' ELSE 'High' END AS confidence_level,
       CASE WHEN d.occupancy_pct > 70 AND d.adr < m.market_avg_price THEN 'High demand and priced under the market: raise the rate.'
            WHEN d.occupancy_pct > 70 THEN 'High demand: there is room to raise the rate.'
            WHEN d.occupancy_pct < 40 AND d.adr > m.market_avg_price THEN 'Low demand and priced over the market: lower the rate.'
            WHEN d.occupancy_pct < 40 THEN 'Low demand: consider lowering the rate.'
            ELSE 'Steady demand: hold the rate or adjust slightly.' END AS explanation
FROM daily d LEFT JOIN market m ON m.hotel_id = d.hotel_id AND m.stay_date = d.stay_date) a JOIN (SELECT stay_date, hotel_id, hotel_name, current_adr, occupancy_pct, revpar, room_nights_sold, room_revenue,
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
))) b ON a.hotel_id = b.hotel_id AND a.stay_date = b.stay_date
