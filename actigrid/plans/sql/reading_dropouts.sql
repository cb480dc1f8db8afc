SELECT series_id, min(step) AS start_step, max(step) AS end_step, count(*) AS samples,
       count(*) FILTER (WHERE enmo IS NULL) AS null_enmo
FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY step)
              - row_number() OVER (PARTITION BY series_id, anglez IS NULL ORDER BY step) AS grp
      FROM typed_samples)
WHERE anglez IS NULL
GROUP BY series_id, grp
