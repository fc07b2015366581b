-- Reference result of inventory_outage_summary, over the definitions in model_reference.sql.
SELECT hotel_id, month, days, open_days, total_unit_days, ooo_unit_days, blocked_unit_days, closed_unit_days,
       maintenance_unit_days, available_unit_days,
       CASE WHEN total_unit_days > 0 THEN CAST(CAST((CASE WHEN ((total_unit_days - available_unit_days) * 100) < 0 THEN -1 ELSE 1 END) * ((2 * CAST(abs((total_unit_days - available_unit_days) * 100) * 100 AS HUGEINT) + (total_unit_days)) // (2 * (total_unit_days))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS lost_share_pct
FROM (SELECT hotel_id, CAST(date_trunc('month', inventory_date) AS DATE) AS month, count(*) AS days,
             count(*) FILTER (WHERE is_open = 1) AS open_days,
             CAST(sum(total_units) AS BIGINT) AS total_unit_days, CAST(sum(ooo_units) AS BIGINT) AS ooo_unit_days,
             CAST(sum(blocked_units) AS BIGINT) AS blocked_unit_days, CAST(sum(closed_units) AS BIGINT) AS closed_unit_days,
             CAST(sum(maintenance_units) AS BIGINT) AS maintenance_unit_days, CAST(sum(available_units) AS BIGINT) AS available_unit_days
      FROM inventory_valid GROUP BY 1, 2)
