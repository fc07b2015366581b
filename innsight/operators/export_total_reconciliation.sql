-- Reference result of export_total_reconciliation, over the definitions in model_reference.sql.
SELECT hotel_id, reservation_id, room_revenue, city_tax_amount, extras_amount, total_amount,
       CAST(total_amount - (room_revenue + city_tax_amount + extras_amount) AS DECIMAL(18,6)) AS difference
FROM export_stg WHERE total_amount <> room_revenue + city_tax_amount + extras_amount
