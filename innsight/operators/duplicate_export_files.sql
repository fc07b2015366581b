-- Reference result of duplicate_export_files, over the definitions in model_reference.sql.
SELECT export_file, max(hotel_id) AS hotel_id, count(*) AS distinct_lines, CAST(sum(c) AS BIGINT) AS total_rows, max(c) AS max_copies
FROM (SELECT export_file, file_line, max(hotel_id) AS hotel_id, count(*) AS c FROM pms_export_lines GROUP BY 1, 2)
GROUP BY export_file HAVING max(c) > 1
