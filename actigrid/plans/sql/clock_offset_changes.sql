SELECT series_id, step, event_start, CAST(prev_off AS INT) AS offset_before_minutes,
       CAST(off AS INT) AS offset_after_minutes
FROM (SELECT *, lag(off) OVER (PARTITION BY series_id ORDER BY step) AS prev_off
      FROM (SELECT DISTINCT series_id, step,
                   CAST(strptime(substr("timestamp", 1, 19), '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS event_start,
                   (CASE WHEN substr("timestamp", 20, 1) = '-' THEN -1 ELSE 1 END * (CAST(substr("timestamp", 21, 2) AS INT) * 60 + CAST(substr("timestamp", 23, 2) AS INT))) AS off
            FROM accel_samples WHERE regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') AND try_strptime(substr("timestamp", 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL))
WHERE prev_off IS NOT NULL AND prev_off <> off
