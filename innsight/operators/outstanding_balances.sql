-- Reference result of outstanding_balances, over the definitions in model_reference.sql.
SELECT hotel_id, source_system, reservation_id, reservation_status, checkin_date, total_amount, paid_amount,
       total_amount - paid_amount AS balance_due, CAST(checkin_date - DATE '2025-06-15' AS INTEGER) AS days_to_arrival
FROM fact WHERE reservation_status IN ('Confirmed', 'Option') AND checkin_date >= DATE '2025-06-15' AND total_amount > paid_amount
