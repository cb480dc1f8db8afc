SELECT series_id, step AS last_step, nxt AS next_step, nxt - step - 1 AS missing_steps,
       CAST(nxt_i - i AS BIGINT) AS elapsed_seconds
FROM (SELECT series_id, step, i, lead(step) OVER w AS nxt, lead(i) OVER w AS nxt_i
      FROM (SELECT series_id, step, min(i) AS i FROM
              (SELECT series_id, step, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') AND try_strptime(substr("timestamp", 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL THEN CAST(epoch(try_strptime(substr("timestamp", 1, 19), '%Y-%m-%dT%H:%M:%S')) AS BIGINT) - (CASE WHEN substr("timestamp", 20, 1) = '-' THEN -1 ELSE 1 END * (CAST(substr("timestamp", 21, 2) AS INT) * 60 + CAST(substr("timestamp", 23, 2) AS INT))) * 60 END AS i FROM accel_samples WHERE step IS NOT NULL)
            GROUP BY series_id, step)
      WINDOW w AS (PARTITION BY series_id ORDER BY step))
WHERE nxt - step > 1
