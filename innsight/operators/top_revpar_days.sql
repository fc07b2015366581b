-- Reference result of top_revpar_days, over the definitions in model_reference.sql.
SELECT hotel_id, CAST(day_rank AS INTEGER) AS day_rank, stay_date, revpar, occupancy_pct, adr FROM (
    SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY revpar DESC, stay_date) AS day_rank FROM daily
) WHERE day_rank <= 10
