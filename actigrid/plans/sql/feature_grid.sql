-- Shared steps of the reference SQL: the body of a WITH clause (no leading WITH).
-- Reads views accel_samples and sleep_events.  Written as plain joins and SQL windows
-- over whole recordings, a different route from the chunked Spark jobs.
typed_samples AS (
    SELECT DISTINCT series_id, step,
           CAST(strptime(substr("timestamp", 1, 19), '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS event_start,
           CAST(anglez AS DOUBLE) AS anglez, CAST(enmo AS DOUBLE) AS enmo
    FROM accel_samples
    WHERE regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}')
      AND try_strptime(substr("timestamp", 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
),
typed_events AS (
    SELECT DISTINCT series_id, night, event, step,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}')
                THEN CAST(try_strptime(substr("timestamp", 1, 19), '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) END
               AS event_start
    FROM sleep_events
),
ev AS (
    SELECT DISTINCT series_id, night, event, step, "timestamp" FROM sleep_events
),
ev_ordered AS (
    SELECT *, CASE WHEN event = 'onset' THEN 0 ELSE 1 END AS ev_r FROM typed_events
),
ev_intervals AS (
    SELECT series_id, night, event, ev_r, step, event_start,
           lead(event_start) OVER (PARTITION BY series_id ORDER BY night, ev_r, event) - INTERVAL 5 SECOND
               AS event_end
    FROM ev_ordered
),
ev_bounds0 AS (
    SELECT series_id, night, event, ev_r, step,
           coalesce(event_start, event_end - INTERVAL 2 HOUR) AS event_start,
           coalesce(event_end, event_start + INTERVAL 2 HOUR) AS event_end
    FROM ev_intervals
),
ev_bounds AS (
    SELECT *,
           CASE WHEN event_start IS NULL AND event_end IS NULL THEN -1
                WHEN event = 'onset' THEN 0 ELSE 1 END AS target,
           CAST(trunc((epoch(event_end) - epoch(event_start)) / 3600.0) AS BIGINT) * 720 AS "offset"
    FROM ev_bounds0
),
ev_neighbours AS (
    SELECT *,
           lag(step) OVER w AS prev_step, lag("offset") OVER w AS prev_offset, lead(step) OVER w AS next_step
    FROM ev_bounds
    WINDOW w AS (PARTITION BY series_id ORDER BY night, ev_r, event)
),
ev_imputed AS (
    SELECT series_id, night, event, ev_r, event_start, event_end, target,
           CASE WHEN step IS NOT NULL THEN step
                WHEN event = 'onset' THEN prev_step + prev_offset
                WHEN event = 'wakeup' THEN next_step - "offset" END AS step2,
           11 AS target_sw
    FROM ev_neighbours
    WHERE NOT (event_start IS NULL AND event_end IS NULL AND prev_offset IS NULL)
),
ev_winner AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, step2 ORDER BY night DESC, ev_r DESC, event DESC) AS rk
        FROM ev_imputed WHERE step2 IS NOT NULL)
    WHERE rk = 1
),
series_start AS (
    SELECT series_id, arg_min(event_start, step) AS f FROM typed_samples GROUP BY series_id
),
clocked AS (
    SELECT s.*, st.f,
           s.step + (hour(st.f) * 720 + minute(st.f) * 12 + second(st.f) / 5.0) AS x
    FROM typed_samples s JOIN series_start st USING (series_id)
),
clocked2 AS (
    SELECT series_id, step, event_start, anglez, enmo,
           CAST(floor(x / 17280.0) AS BIGINT) AS day_index,
           CAST(trunc(x - 17280.0 * floor(x / 17280.0)) AS BIGINT) AS daily_step,
           CAST((isodow(f) - 1) + ((CAST(floor(x / 17280.0) AS BIGINT) % 7) + 7) % 7 AS BIGINT) AS dayofweek
    FROM clocked
),
attached AS (
    SELECT c.*, w.event_end, w.target AS ev_target, w.target_sw AS ev_sw
    FROM clocked2 c LEFT JOIN ev_winner w ON c.series_id = w.series_id AND c.step = w.step2
),
labelled AS (
    SELECT *,
           coalesce(last_value(ev_target IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY step
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -1) AS target,
           coalesce(abs(anglez - lag(anglez) OVER (PARTITION BY series_id ORDER BY step)), 0.0) AS diff_anglez,
           CASE WHEN anglez IS NOT NULL THEN 1 ELSE 0 END AS mask,
           row_number() OVER (PARTITION BY series_id ORDER BY step) - 1 AS pos,
           count(*) OVER (PARTITION BY series_id) AS n_rows
    FROM attached
),
bands AS (
    SELECT * FROM (VALUES (11, 0, 1), (10, 1, 12), (9, 12, 36), (8, 36, 60), (7, 60, 90), (6, 90, 120),
                          (5, 120, 150), (4, 150, 180), (3, 180, 240), (2, 240, 300), (1, 300, 360))
        AS b(score, lo, hi)
),
anchors AS (
    SELECT series_id, pos AS a, n_rows FROM labelled WHERE ev_sw IS NOT NULL
),
band_before AS (
    SELECT DISTINCT l.series_id, l.pos, l.step, b.score AS band_score
    FROM labelled l
    JOIN anchors an ON l.series_id = an.series_id AND an.a - l.pos BETWEEN 1 AND 360
    JOIN bands b ON an.a - l.pos > b.lo AND an.a - l.pos <= b.hi AND an.a - b.hi >= 0
),
band_after AS (
    SELECT DISTINCT l.series_id, l.pos, l.step, b.score AS band_score
    FROM labelled l
    JOIN anchors an ON l.series_id = an.series_id AND l.pos - an.a BETWEEN 1 AND 360
    JOIN bands b ON l.pos - an.a > b.lo AND l.pos - an.a <= b.hi AND an.a + b.hi <= an.n_rows - 1
),
band_sum AS (
    SELECT series_id, pos, sum(band_score) AS bt
    FROM (SELECT * FROM band_before UNION ALL SELECT * FROM band_after)
    GROUP BY series_id, pos
),
scored AS (
    SELECT l.*, nullif(coalesce(l.ev_sw, 0) + coalesce(bs.bt, 0), 0) AS target_sw
    FROM labelled l LEFT JOIN band_sum bs ON l.series_id = bs.series_id AND l.pos = bs.pos
),
pads AS (
    SELECT f.series_id, f.day_index, r.ds AS daily_step, f.event_start AS cal_src
    FROM scored f, LATERAL (SELECT unnest(range(0, f.daily_step)) AS ds) r
    WHERE f.pos = 0
    UNION ALL
    SELECT l.series_id, l.day_index, r.ds AS daily_step, l.event_start AS cal_src
    FROM scored l, LATERAL (SELECT unnest(range(l.daily_step + 1, 17280)) AS ds) r
    WHERE l.pos = l.n_rows - 1
),
grid AS (
    SELECT series_id, day_index * 17280 + daily_step AS "index", day_index, daily_step, step,
           event_start, event_end, coalesce(anglez, 0.0) AS anglez, coalesce(enmo, 0.0) AS enmo,
           dayofweek, target, coalesce(target_sw, 0) AS target_sw, diff_anglez, mask,
           false AS is_pad, day(event_start) AS "day", month(event_start) AS "month", year(event_start) AS "year"
    FROM scored
    UNION ALL
    SELECT series_id, day_index * 17280 + daily_step, day_index, daily_step, 0,
           NULL::TIMESTAMP, NULL::TIMESTAMP, 0.0, 0.0, 0, 0, 0, 0.0, 0,
           true, day(cal_src), month(cal_src), year(cal_src)
    FROM pads
),
grid_labelled AS (
    SELECT *,
           'ts_' || CAST("year" AS VARCHAR) || CAST("month" AS VARCHAR) || CAST("day" AS VARCHAR) AS time_label,
           'm_' || CAST("year" AS VARCHAR) || CAST("month" AS VARCHAR) || CAST("day" AS VARCHAR) AS mask_label,
           'dt_' || CAST("year" AS VARCHAR) || CAST("month" AS VARCHAR) || CAST("day" AS VARCHAR) AS delta_label,
           CASE WHEN is_pad THEN 0 ELSE sum(mask) OVER (PARTITION BY series_id, daily_step ORDER BY day_index
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS anglez_counter
    FROM grid
),
grid_scope AS (
    SELECT * FROM grid_labelled
),
repeat_pairs AS (
    SELECT g.series_id, g."index", count(o."index") AS same_rows
    FROM grid_scope g
    JOIN grid_scope o
      ON g.series_id = o.series_id AND g.daily_step = o.daily_step AND g.anglez = o.anglez
     AND o.mask = 1 AND NOT isnan(o.anglez) AND NOT isinf(o.anglez)
    WHERE g.mask = 1 AND NOT isnan(g.anglez) AND NOT isinf(g.anglez)
    GROUP BY g.series_id, g."index"
),
repeats AS (
    SELECT g.*, coalesce(rp.same_rows - 1, -1) AS anglez_numrepeat,
           CASE WHEN g.mask = 1 THEN sum(g.mask) OVER (PARTITION BY g.series_id, g.daily_step) ELSE 0 END
               AS anglez_daycounter
    FROM grid_scope g LEFT JOIN repeat_pairs rp ON g.series_id = rp.series_id AND g."index" = rp."index"
),
validity AS (
    SELECT *,
           sum(CASE WHEN anglez_numrepeat > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY series_id, daily_step
               ORDER BY day_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS anglez_nancounter,
           anglez_numrepeat > 0 AS anglez_nanexist,
           anglez_numrepeat = 0 AS maybe_not_nan,
           CASE WHEN anglez_numrepeat = 0 THEN mask ELSE 0 END AS valid,
           diff_anglez * CASE WHEN anglez_numrepeat = 0 THEN 1.0 ELSE 0.0 END AS anglez_valid
    FROM repeats
),
slot_sums AS (
    SELECT series_id, daily_step, sum(anglez_valid) AS anglez_sum, sum(valid) AS valid_sum,
           max(step) AS slot_max_step,
           sum(mask) AS slot_cover
    FROM validity GROUP BY series_id, daily_step
),
slot_means AS (
    SELECT *, CASE WHEN valid_sum <> 0 THEN anglez_sum / valid_sum END AS anglez_daymean,
           max(slot_cover) OVER (PARTITION BY series_id) AS max_daycounter,
           max(slot_max_step) OVER (PARTITION BY series_id) AS max_step
    FROM slot_sums
),
deviations AS (
    SELECT v.*, m.anglez_sum, m.valid_sum, m.anglez_daymean, m.max_daycounter, m.max_step,
           (v.anglez_valid - m.anglez_daymean) * v.valid AS anglez_dev
    FROM validity v JOIN slot_means m ON v.series_id = m.series_id AND v.daily_step = m.daily_step
),
slot_stats AS (
    SELECT *,
           sum(anglez_dev * anglez_dev) OVER (PARTITION BY series_id, daily_step) AS anglez_dev_sqr
    FROM deviations
),
slot_stats2 AS (
    SELECT *, CASE WHEN valid_sum <> 0 THEN sqrt(anglez_dev_sqr / valid_sum) END AS anglez_daystd,
           CASE WHEN isnan(anglez / 180 * pi()) THEN anglez / 180 * pi()
                WHEN anglez / 180 * pi() < -0.99999 THEN -0.99999
                WHEN anglez / 180 * pi() > 0.99999 THEN 0.99999 ELSE anglez / 180 * pi() END AS tan_c
    FROM slot_stats
),
features AS (
    SELECT "index", series_id, step, event_start,
           anglez / 90.0 AS anglez,
           CASE WHEN ln(1 + enmo) IS NULL OR isnan(ln(1 + enmo)) THEN ln(1 + enmo)
                WHEN ln(1 + enmo) < 0 THEN 0.0 WHEN ln(1 + enmo) > 5 THEN 5.0 ELSE ln(1 + enmo) END AS enmo,
           daily_step / 17280.0 AS daily_step,
           dayofweek / 7.0 AS dayofweek,
           event_end,
           CAST(target AS FLOAT) AS target, CAST(target_sw AS FLOAT) AS target_sw,
           diff_anglez, mask, anglez_counter, "day", "month", "year", time_label, mask_label, delta_label,
           anglez_numrepeat,
           CASE WHEN max_daycounter <> 0 THEN anglez_daycounter / max_daycounter END AS anglez_daycounter,
           CAST(CASE WHEN anglez_nancounter > 2 THEN 1 ELSE 0 END AS FLOAT) AS anglez_nancounter,
           CAST(CASE WHEN anglez_nanexist THEN 1 ELSE 0 END AS FLOAT) AS anglez_nanexist,
           maybe_not_nan, valid, anglez_valid, anglez_sum, valid_sum, anglez_dev, anglez_dev_sqr,
           CASE WHEN anglez_daymean / 90 IS NULL OR isnan(anglez_daymean / 90) THEN anglez_daymean / 90
                WHEN anglez_daymean / 90 < 0 THEN 0.0 WHEN anglez_daymean / 90 > 2 THEN 2.0
                ELSE anglez_daymean / 90 END AS anglez_daymean,
           CASE WHEN anglez_daystd / 90 IS NULL OR isnan(anglez_daystd / 90) THEN anglez_daystd / 90
                WHEN anglez_daystd / 90 < 0 THEN 0.0 WHEN anglez_daystd / 90 > 2 THEN 2.0
                ELSE anglez_daystd / 90 END AS anglez_daystd,
           sqrt(pow(enmo + 1, 2) / (1 + tan_c * tan_c)) AS axay,
           tan_c * sqrt(pow(enmo + 1, 2) / (1 + tan_c * tan_c)) AS az,
           CASE WHEN max_step <> 0 THEN step / max_step END AS step_count
    FROM slot_stats2
)
