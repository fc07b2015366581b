-- Reference result of export_quarantine, over the definitions in model_reference.sql.
SELECT * FROM (
    SELECT export_file, file_line, hotel_id, exported_at, code, row_type,
           concat_ws(',',
               CASE WHEN code IS NULL OR trim(code) = '' THEN 'blank_code' END,
               CASE WHEN row_type IS NULL OR row_type NOT IN ('ROOM', 'CITY_TAX_ROOM', 'EXTRA', 'TOTAL') THEN 'unknown_row_type' END,
               CASE WHEN (created IS NOT NULL AND trim(created) <> '' AND NOT (regexp_matches(created, '^[0-9]{2}.[0-9]{2}.[0-9]{4}') AND try_cast(substr(created, 7, 4) || '-' || substr(created, 4, 2) || '-' || substr(created, 1, 2) AS DATE) IS NOT NULL)) OR (date_from IS NOT NULL AND trim(date_from) <> '' AND NOT (regexp_matches(date_from, '^[0-9]{2}.[0-9]{2}.[0-9]{4}') AND try_cast(substr(date_from, 7, 4) || '-' || substr(date_from, 4, 2) || '-' || substr(date_from, 1, 2) AS DATE) IS NOT NULL)) OR (date_to IS NOT NULL AND trim(date_to) <> '' AND NOT (regexp_matches(date_to, '^[0-9]{2}.[0-9]{2}.[0-9]{4}') AND try_cast(substr(date_to, 7, 4) || '-' || substr(date_to, 4, 2) || '-' || substr(date_to, 1, 2) AS DATE) IS NOT NULL)) THEN 'bad_date' END,
               CASE WHEN price IS NOT NULL AND trim(price) <> ''
                         AND NOT regexp_full_match(replace(trim(price), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_amount' END
           ) AS reasons
    FROM (SELECT DISTINCT * FROM pms_export_lines)
) WHERE reasons <> ''
