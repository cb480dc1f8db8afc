SELECT series_id, count(*) FILTER (WHERE is_pad) AS pad_rows,
       count(*) FILTER (WHERE NOT is_pad AND target = 0) AS asleep_rows,
       count(*) FILTER (WHERE NOT is_pad AND target = 1) AS awake_rows,
       count(*) FILTER (WHERE NOT is_pad AND target = -1) AS unknown_rows,
       count(*) FILTER (WHERE NOT is_pad AND mask = 0) AS unread_rows
FROM grid GROUP BY series_id
