SELECT n.series_id, count(*) AS stretches, count(*) FILTER (WHERE samples > 0 AND 2 * caught >= samples) AS found,
       count(*) FILTER (WHERE samples > 0 AND 2 * caught >= samples) / count(*) AS recall,
       CAST(sum(samples) AS BIGINT) AS samples, CAST(sum(caught) AS BIGINT) AS caught
FROM (SELECT w.series_id, w.first_step, w.last_step, count(v.step) AS samples,
             count(*) FILTER (WHERE v.anglez_numrepeat > 0) AS caught
      FROM (SELECT DISTINCT series_id, first_step, last_step FROM trial_nonwear) w
      LEFT JOIN (SELECT * FROM validity WHERE NOT is_pad) v
        ON v.series_id = w.series_id AND v.step BETWEEN w.first_step AND w.last_step
      GROUP BY ALL) n
GROUP BY n.series_id
