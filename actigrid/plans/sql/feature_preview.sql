SELECT * FROM features ORDER BY series_id, "index" LIMIT 5
