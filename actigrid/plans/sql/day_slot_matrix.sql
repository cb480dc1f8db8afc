SELECT sl.series_id, sl.daily_step, list(dd.day_index ORDER BY dd.day_index) AS days,
       list(g.anglez ORDER BY dd.day_index) AS anglez_by_day, list(g.mask ORDER BY dd.day_index) AS mask_by_day
FROM (SELECT DISTINCT series_id, daily_step FROM grid) sl
JOIN (SELECT DISTINCT series_id, day_index FROM grid) dd ON sl.series_id = dd.series_id
LEFT JOIN grid g ON g.series_id = sl.series_id AND g.daily_step = sl.daily_step AND g.day_index = dd.day_index
GROUP BY sl.series_id, sl.daily_step
