, readings AS (
    SELECT *, anglez IS NOT NULL AND NOT isnan(anglez) AND NOT isinf(anglez) AS fin FROM labelled
),
hourly AS (
    SELECT series_id, day_index * 24 + daily_step // 720 AS clock, daily_step // 720 AS "hour", avg(enmo) AS x
    FROM (SELECT *, count(*) OVER (PARTITION BY series_id, daily_step, CASE WHEN fin THEN anglez END) AS same FROM readings)
    WHERE fin AND same = 1 AND enmo IS NOT NULL AND NOT isnan(enmo) AND NOT isinf(enmo)
    GROUP BY ALL
),
mean_day AS (SELECT series_id, "hour", avg(x) AS p FROM hourly GROUP BY ALL),
whole AS (
    SELECT h.series_id, count(*) AS n, avg(h.x) AS m, var_pop(h.x) * count(*) AS q, count(b.x) AS k,
           sum((h.x - b.x) ** 2) AS changes
    FROM hourly h LEFT JOIN hourly b ON b.series_id = h.series_id AND b.clock = h.clock - 1
    GROUP BY h.series_id
),
wrapped AS (
    SELECT a.series_id, a."hour", avg(b.p) FILTER (WHERE (b."hour" - a."hour" + 24) % 24 < 5) AS five,
           avg(b.p) FILTER (WHERE (b."hour" - a."hour" + 24) % 24 < 10) AS ten
    FROM mean_day a JOIN mean_day b USING (series_id) GROUP BY ALL
),
ends AS (
    SELECT series_id, min(five) AS l5, arg_min("hour", five) AS l5_hour, max(ten) AS m10, arg_max("hour", ten) AS m10_hour
    FROM wrapped GROUP BY series_id HAVING count(*) = 24
)
SELECT w.series_id, n AS hours,
       CASE WHEN q <> 0 THEN n * (SELECT sum((p - w.m) ** 2) FROM mean_day d WHERE d.series_id = w.series_id) / (24 * q) END AS stability,
       CASE WHEN k * q <> 0 THEN n * changes / (k * q) END AS variability,
       l5, l5_hour, m10, m10_hour, CASE WHEN m10 + l5 <> 0 THEN (m10 - l5) / (m10 + l5) END AS amplitude
FROM whole w JOIN ends USING (series_id)
