SELECT r.series_id, r."rows", s.samples, r."rows" - s.samples AS repeated_rows, s.first_step, s.last_step,
       s.first_time, s.last_time, s.last_step - s.first_step + 1 - s.samples AS gap_steps,
       s.null_anglez, s.nan_anglez, s.null_enmo, s.days
FROM (SELECT series_id, count(*) AS "rows" FROM accel_samples GROUP BY series_id) r
JOIN (SELECT series_id, count(*) AS samples, min(step) AS first_step, max(step) AS last_step,
             arg_min(event_start, step) AS first_time, arg_max(event_start, step) AS last_time,
             count(*) FILTER (WHERE anglez IS NULL) AS null_anglez,
             count(*) FILTER (WHERE isnan(anglez)) AS nan_anglez,
             count(*) FILTER (WHERE enmo IS NULL) AS null_enmo,
             count(DISTINCT day_index) AS days
      FROM clocked2 GROUP BY series_id) s USING (series_id)
