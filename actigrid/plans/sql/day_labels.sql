SELECT series_id, "index", time_label, mask_label, delta_label FROM grid_labelled
