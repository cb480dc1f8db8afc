, nights AS (
    SELECT o.series_id, dayofweek(w.event_start) IN (0, 6) AS free,
           date_diff('second', date_trunc('day', o.event_start - INTERVAL 12 HOUR) + INTERVAL 12 HOUR, o.event_start) / 3600.0
           + (w.step - o.step) * 5 / 7200.0 AS middle
    FROM typed_events o JOIN typed_events w ON o.series_id = w.series_id AND o.night = w.night
    WHERE o.event = 'onset' AND w.event = 'wakeup' AND w.step > o.step AND o.event_start IS NOT NULL AND w.event_start IS NOT NULL
),
by_night AS (
    SELECT series_id, count(*) FILTER (free) AS free_nights, count(*) FILTER (NOT free) AS work_nights,
           avg(middle) FILTER (free) AS free_middle, avg(middle) FILTER (NOT free) AS work_middle
    FROM nights GROUP BY series_id
),
by_pair AS (
    SELECT a.series_id, count(b.step) AS pairs, avg(CASE WHEN b.step IS NOT NULL THEN CAST(a.target = b.target AS INT) END) AS equal
    FROM labelled a LEFT JOIN labelled b ON a.series_id = b.series_id AND b.step = a.step + 17280 AND a.target >= 0 AND b.target >= 0
    GROUP BY a.series_id
)
SELECT p.series_id, p.pairs, 200 * p.equal - 100 AS regularity, coalesce(n.free_nights, 0) AS free_nights,
       coalesce(n.work_nights, 0) AS work_nights, n.free_middle, n.work_middle, n.free_middle - n.work_middle AS shift_hours
FROM by_pair p LEFT JOIN by_night n ON p.series_id = n.series_id
