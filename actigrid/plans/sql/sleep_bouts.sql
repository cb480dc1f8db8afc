SELECT series_id, min(step) AS start_step, max(step) AS end_step, CAST(target AS INT) AS target, count(*) AS samples
FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY step)
              - row_number() OVER (PARTITION BY series_id, target ORDER BY step) AS grp
      FROM labelled)
GROUP BY series_id, target, grp
