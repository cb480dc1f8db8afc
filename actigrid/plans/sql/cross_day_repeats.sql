SELECT series_id, "index", anglez_numrepeat FROM repeats
