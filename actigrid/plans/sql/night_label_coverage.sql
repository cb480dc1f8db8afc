SELECT series_id, count(*) AS nights, count(*) FILTER (WHERE n_step = n_rows) AS scored,
       count(*) FILTER (WHERE n_step > 0 AND n_step < n_rows) AS partial, count(*) FILTER (WHERE n_step = 0) AS unscored
FROM (SELECT series_id, night, count(*) AS n_rows, count(step) AS n_step FROM typed_events GROUP BY series_id, night)
GROUP BY series_id
