SELECT series_id, "index", anglez_daycounter FROM repeats
