SELECT series_id, step, diff_anglez, mask FROM labelled
