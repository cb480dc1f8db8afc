SELECT series_id, night, event, step, event_start, event_end FROM ev_intervals
