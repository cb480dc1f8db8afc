SELECT series_id, night, event, event_start, event_end, target, step2, target_sw FROM ev_imputed
