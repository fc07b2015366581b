-- Reference result of nightly_full_refresh: the row count of every stored table, over the definitions in
-- operators/model_reference.sql. The pricing tables and the dashboard have one row per daily KPI row.
SELECT 'stg_reservations' AS table_name, count(*) AS row_count FROM stg
UNION ALL
SELECT 'fact_reservations' AS table_name, count(*) AS row_count FROM fact
UNION ALL
SELECT 'fact_room_nights' AS table_name, count(*) AS row_count FROM nights
UNION ALL
SELECT 'fact_otb_snapshots' AS table_name, count(*) AS row_count FROM otb
UNION ALL
SELECT 'pickup_daily' AS table_name, count(*) AS row_count FROM pickup
UNION ALL
SELECT 'pickup_summary' AS table_name, count(*) AS row_count FROM pickup_sum
UNION ALL
SELECT 'ingest_competitor_rates' AS table_name, count(*) AS row_count FROM rates
UNION ALL
SELECT 'market_daily' AS table_name, count(*) AS row_count FROM market
UNION ALL
SELECT 'ingest_inventory_daily' AS table_name, count(*) AS row_count FROM inventory_valid
UNION ALL
SELECT 'daily_performance' AS table_name, count(*) AS row_count FROM daily
UNION ALL
SELECT 'executive_summary' AS table_name, count(*) AS row_count FROM (SELECT hotel_id, hotel_name, count(DISTINCT stay_date) AS days_in_scope,
       CAST(sum(room_nights_sold) AS BIGINT) AS total_room_nights_sold,
       CAST(sum(room_revenue) AS DECIMAL(18,2)) AS total_room_revenue,
       CASE WHEN sum(room_nights_sold) > 0 THEN CAST(CAST((CASE WHEN (sum(room_revenue)) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(sum(room_revenue)) * 100 AS HUGEINT) + (sum(room_nights_sold))) // (2 * (sum(room_nights_sold)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS adr,
       CAST(CAST((CASE WHEN (sum(occupancy_pct)) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(sum(occupancy_pct)) * 100 AS HUGEINT) + (count(occupancy_pct))) // (2 * (count(occupancy_pct)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_occupancy_pct,
       CAST(CAST((CASE WHEN (sum(revpar)) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs(sum(revpar)) * 100 AS HUGEINT) + (count(revpar))) // (2 * (count(revpar)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_revpar,
       min(stay_date) AS period_start, max(stay_date) AS period_end
FROM daily GROUP BY hotel_id, hotel_name)
UNION ALL
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM range(DATE '2024-01-01', DATE '2031-01-01', INTERVAL 1 DAY)
UNION ALL
SELECT 'build_dim_hotel' AS table_name, count(*) AS row_count FROM (SELECT * EXCLUDE (n) FROM (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY hotel_id) AS n FROM (SELECT DISTINCT * FROM hotel_master))) WHERE n = 1 AND hotel_name IS NOT NULL AND total_units IS NOT NULL)
UNION ALL
SELECT 'dim_market' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT channel_raw, segment_raw FROM stg)
UNION ALL
SELECT 'dim_rate_plan' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT rate_plan FROM stg)
UNION ALL
SELECT 'pricing_market_rules' AS table_name, count(*) AS row_count FROM daily
UNION ALL
SELECT 'pricing_demand_score' AS table_name, count(*) AS row_count FROM daily
UNION ALL
SELECT 'pricing_dashboard' AS table_name, count(*) AS row_count FROM daily
