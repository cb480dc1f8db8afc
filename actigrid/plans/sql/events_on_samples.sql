SELECT series_id, step, event_start, anglez, enmo, event_end, ev_target AS target, ev_sw AS target_sw FROM attached
