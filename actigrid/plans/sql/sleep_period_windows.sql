, levels AS (
    SELECT *, median(CASE WHEN mask = 1 AND NOT isnan(diff_anglez) THEN diff_anglez END)
                  OVER (PARTITION BY series_id ORDER BY step RANGE BETWEEN 30 PRECEDING AND 30 FOLLOWING) AS "level",
           CASE WHEN anglez IS NULL OR isnan(anglez) OR isinf(anglez) THEN 0
                ELSE count(*) OVER (PARTITION BY series_id, daily_step, anglez) - 1 END AS same
    FROM labelled
),
blocks AS (
    SELECT series_id, min(step) AS first_step, max(step) AS last_step
    FROM (SELECT *, pos - row_number() OVER (PARTITION BY series_id ORDER BY pos) AS grp FROM levels WHERE "level" < 0.5)
    GROUP BY series_id, grp HAVING max(step) - min(step) + 1 >= 360
),
joined AS (
    SELECT series_id, min(first_step) AS start_step, max(last_step) AS end_step
    FROM (SELECT *, sum(fresh) OVER (PARTITION BY series_id ORDER BY first_step) AS grp
          FROM (SELECT *, CASE WHEN first_step - lag(last_step) OVER (PARTITION BY series_id ORDER BY first_step) <= 720
                               THEN 0 ELSE 1 END AS fresh FROM blocks))
    GROUP BY series_id, grp
),
nights AS (
    SELECT j.*, CAST(floor((l.day_index * 17280 + l.daily_step - 8640) / 17280) AS BIGINT) AS night, l.event_start AS start_time
    FROM joined j JOIN levels l ON l.series_id = j.series_id AND l.step = j.start_step
)
SELECT n.series_id, n.night, n.start_step, n.end_step, n.start_time, e.event_start AS end_time,
       (n.end_step - n.start_step + 1) * 5 / 60 AS sleep_minutes,
       (SELECT count(*) FROM levels l WHERE l.series_id = n.series_id AND l.same > 0
           AND l.step BETWEEN n.start_step AND n.end_step) AS filler_samples
FROM (SELECT *, row_number() OVER (PARTITION BY series_id, night ORDER BY end_step - start_step DESC, start_step) AS rk FROM nights) n
JOIN levels e ON e.series_id = n.series_id AND e.step = n.end_step
WHERE n.rk = 1
