SELECT series_id, "index", anglez_dev, anglez_dev_sqr FROM slot_stats2
