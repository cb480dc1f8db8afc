SELECT series_id, "index", "day", "month", "year" FROM grid
