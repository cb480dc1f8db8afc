SELECT series_id, min("index") AS start_index, max("index") AS end_index,
       max("index") - min("index") + 1 AS grid_rows,
       arg_min(step, "index") AS first_step, arg_max(step, "index") AS last_step,
       arg_min(event_start, "index") AS first_time, arg_max(event_start, "index") AS last_time
FROM (SELECT *, "index" - row_number() OVER (PARTITION BY series_id ORDER BY "index") AS grp
      FROM validity WHERE anglez_numrepeat > 0)
GROUP BY series_id, grp
