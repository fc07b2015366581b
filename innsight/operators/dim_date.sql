-- Reference result of dim_date, over the definitions in model_reference.sql.
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, year(d) AS year_num, month(d) AS month_num,
       ['Gennaio','Febbraio','Marzo','Aprile','Maggio','Giugno','Luglio','Agosto','Settembre','Ottobre','Novembre','Dicembre'][month(d)] AS month_name_it,
       quarter(d) AS quarter_num, CAST(strftime(d, '%W') AS INTEGER) AS week_num, day(d) AS day_num,
       ['Lunedi','Martedi','Mercoledi','Giovedi','Venerdi','Sabato','Domenica'][isodow(d)] AS day_name_it,
       isodow(d) AS day_of_week_num, CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN day(d) = 1 THEN 1 ELSE 0 END AS is_month_start, CASE WHEN d = last_day(d) THEN 1 ELSE 0 END AS is_month_end
FROM (SELECT CAST(x AS DATE) AS d FROM range(DATE '2024-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(x))
