-- Reference result of overbooked_days, over the definitions in model_reference.sql.
SELECT hotel_id, stay_date, available_units, room_nights_sold, room_nights_sold - available_units AS overbooked_rooms, is_open FROM daily WHERE room_nights_sold > available_units
