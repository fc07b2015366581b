-- Reference result of incremental_room_nights_merge: the same rows as the full rebuild, over the definitions in
-- operators/model_reference.sql.
SELECT * FROM nights
