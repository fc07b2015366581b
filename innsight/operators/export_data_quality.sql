-- Reference result of export_data_quality, over the definitions in model_reference.sql.
SELECT l.hotel_id, coalesce(r.reservations, 0) AS reservations, l.blank_code_lines,
       coalesce(r.missing_dates, 0) AS missing_dates, coalesce(r.non_positive_stays, 0) AS non_positive_stays,
       coalesce(r.booked_after_arrival, 0) AS booked_after_arrival, coalesce(r.nights_mismatch, 0) AS nights_mismatch,
       coalesce(r.no_room_line, 0) AS no_room_line, coalesce(r.total_mismatch, 0) AS total_mismatch
FROM (SELECT hotel_id, count(DISTINCT (export_file, file_line)) FILTER (WHERE code IS NULL OR trim(code) = '') AS blank_code_lines
      FROM pms_export_lines GROUP BY 1) l
LEFT JOIN (SELECT hotel_id, count(*) AS reservations,
                  count(*) FILTER (WHERE checkin_date IS NULL OR checkout_date IS NULL) AS missing_dates,
                  count(*) FILTER (WHERE checkout_date <= checkin_date) AS non_positive_stays,
                  count(*) FILTER (WHERE booking_date > checkin_date) AS booked_after_arrival,
                  count(*) FILTER (WHERE checkin_date IS NOT NULL AND checkout_date IS NOT NULL
                                   AND (stay_nights IS NULL OR stay_nights <> checkout_date - checkin_date)) AS nights_mismatch,
                  count(*) FILTER (WHERE rooms_booked = 0) AS no_room_line,
                  count(*) FILTER (WHERE total_amount <> room_revenue + city_tax_amount + extras_amount) AS total_mismatch
           FROM export_stg GROUP BY 1) r ON r.hotel_id = l.hotel_id
