SELECT series_id, step, target_sw FROM scored
