SELECT series_id, "index", day_index, daily_step, "day", "month", "year" FROM grid WHERE "day" IN (14, 15, 16)
