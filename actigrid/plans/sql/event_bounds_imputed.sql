SELECT series_id, night, event, step, event_start, event_end, target, "offset" FROM ev_bounds
