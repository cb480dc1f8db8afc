SELECT series_id, step, band_score FROM band_after
