SELECT series_id, day_index, time_label, min(mask_label) AS mask_label, min(delta_label) AS delta_label, count(*) AS grid_rows FROM grid_labelled GROUP BY series_id, day_index, time_label
