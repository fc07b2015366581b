-- Reference result of closed_days_with_bookings, over the definitions in model_reference.sql.
SELECT hotel_id, stay_date, is_open, available_units, closed_units, room_nights_sold, room_revenue FROM daily WHERE room_nights_sold > 0 AND (is_open = 0 OR available_units <= 0)
