SELECT series_id, "index", anglez_daycounter, step_count FROM features
