SELECT series_id, CAST(event_start AS DATE) AS "date",
       count(*) FILTER (WHERE target = 0) AS asleep_samples, count(*) FILTER (WHERE target = 1) AS awake_samples,
       count(*) FILTER (WHERE target = -1) AS unknown_samples,
       count(*) FILTER (WHERE target = 0) * 5 / 60.0 AS asleep_minutes
FROM labelled GROUP BY series_id, CAST(event_start AS DATE)
