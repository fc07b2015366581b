-- Reference result of top_channels_by_revenue, over the definitions in model_reference.sql.
SELECT hotel_id, CAST(channel_rank AS INTEGER) AS channel_rank, channel_raw, room_revenue, reservations FROM (
    SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY room_revenue DESC, channel_raw ASC NULLS LAST) AS channel_rank
    FROM (SELECT hotel_id, channel_raw, CAST(sum(room_revenue) AS DECIMAL(18,2)) AS room_revenue, count(*) AS reservations
          FROM fact WHERE is_cancelled = 0 GROUP BY 1, 2)
) WHERE channel_rank <= 3
