SELECT series_id, day_index, count(*) AS grid_rows, count(*) FILTER (WHERE is_pad) AS pad_rows,
       count(*) FILTER (WHERE mask = 1) AS readings, count(*) FILTER (WHERE anglez_numrepeat > 0) AS filler_rows,
       count(*) FILTER (WHERE valid = 1) AS valid_rows, 17280 - count(*) AS absent_slots
FROM validity GROUP BY series_id, day_index
