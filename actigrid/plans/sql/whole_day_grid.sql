SELECT series_id, "index", day_index, daily_step, step, event_start, event_end, anglez, enmo, dayofweek, target, target_sw, diff_anglez, mask FROM grid
