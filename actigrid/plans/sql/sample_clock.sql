SELECT series_id, step, daily_step, day_index, dayofweek FROM clocked2
