-- Reference result of pricing_market_rules, over the definitions in model_reference.sql.
SELECT d.stay_date, d.hotel_id, d.occupancy_pct, d.adr AS current_adr, d.adr AS base_price,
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
FROM daily d LEFT JOIN market m ON m.hotel_id = d.hotel_id AND m.stay_date = d.stay_date
