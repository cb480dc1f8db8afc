SELECT a.series_id, a.daily_step, b.n AS valid_sum, b.mean AS anglez_daymean,
       sqrt(sum(((a.av - b.mean) * a.v) * ((a.av - b.mean) * a.v)) / b.n) AS anglez_daystd
FROM (SELECT *, CASE WHEN r = 0 THEN 1 ELSE 0 END AS v, diff_anglez * CASE WHEN r = 0 THEN 1 ELSE 0 END AS av
      FROM (SELECT *, CASE WHEN fin THEN count(*) OVER (PARTITION BY series_id, daily_step, CASE WHEN fin THEN anglez END) - 1
                      ELSE -1 END AS r
            FROM (SELECT *, anglez IS NOT NULL AND NOT isnan(anglez) AND NOT isinf(anglez) AS fin FROM labelled))) a
JOIN (SELECT series_id, daily_step, sum(v) AS n, CASE WHEN sum(v) <> 0 THEN sum(av) / sum(v) END AS mean
      FROM (SELECT *, CASE WHEN r = 0 THEN 1 ELSE 0 END AS v, diff_anglez * CASE WHEN r = 0 THEN 1 ELSE 0 END AS av
            FROM (SELECT *, CASE WHEN fin THEN count(*) OVER (PARTITION BY series_id, daily_step, CASE WHEN fin THEN anglez END) - 1
                            ELSE -1 END AS r
                  FROM (SELECT *, anglez IS NOT NULL AND NOT isnan(anglez) AND NOT isinf(anglez) AS fin FROM labelled)))
      GROUP BY series_id, daily_step) b
  ON a.series_id = b.series_id AND a.daily_step = b.daily_step
GROUP BY a.series_id, a.daily_step, b.n, b.mean
