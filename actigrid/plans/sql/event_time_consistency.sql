SELECT e.series_id, e.night, e.event, e.step, e."timestamp" AS event_timestamp, s."timestamp" AS sample_timestamp
FROM (SELECT DISTINCT series_id, night, event, step, "timestamp" FROM sleep_events WHERE step IS NOT NULL) e
LEFT JOIN (SELECT series_id, step, min("timestamp") AS "timestamp" FROM accel_samples GROUP BY series_id, step) s
  ON e.series_id = s.series_id AND e.step = s.step
WHERE s."timestamp" IS NULL OR (CASE WHEN regexp_full_match(e."timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') AND try_strptime(substr(e."timestamp", 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL THEN CAST(epoch(try_strptime(substr(e."timestamp", 1, 19), '%Y-%m-%dT%H:%M:%S')) AS BIGINT) - (CASE WHEN substr(e."timestamp", 20, 1) = '-' THEN -1 ELSE 1 END * (CAST(substr(e."timestamp", 21, 2) AS INT) * 60 + CAST(substr(e."timestamp", 23, 2) AS INT))) * 60 END) IS DISTINCT FROM (CASE WHEN regexp_full_match(s."timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') AND try_strptime(substr(s."timestamp", 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL THEN CAST(epoch(try_strptime(substr(s."timestamp", 1, 19), '%Y-%m-%dT%H:%M:%S')) AS BIGINT) - (CASE WHEN substr(s."timestamp", 20, 1) = '-' THEN -1 ELSE 1 END * (CAST(substr(s."timestamp", 21, 2) AS INT) * 60 + CAST(substr(s."timestamp", 23, 2) AS INT))) * 60 END)
