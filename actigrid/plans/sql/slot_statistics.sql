SELECT DISTINCT series_id, daily_step, anglez_sum, valid_sum, anglez_daymean, anglez_daystd FROM slot_stats2
