SELECT daily_step, count(DISTINCT series_id) AS series, count(*) AS valid_rows,
       avg(diff_anglez) AS mean_diff_anglez, avg(enmo) AS mean_enmo
FROM validity WHERE valid = 1 GROUP BY daily_step
