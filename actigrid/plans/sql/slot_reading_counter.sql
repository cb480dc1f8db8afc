SELECT series_id, "index", anglez_counter FROM grid_labelled
