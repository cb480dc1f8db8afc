SELECT series_id, "index", daily_step, anglez, enmo, dayofweek, target, target_sw, anglez_daymean, anglez_daystd, anglez_nancounter, anglez_nanexist FROM features
