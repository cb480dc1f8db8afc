SELECT o.series_id, o.night, o.step AS onset_step, w.step AS wakeup_step,
       o.event_start AS onset_time, w.event_start AS wakeup_time, (w.step - o.step) * 5 / 60.0 AS sleep_minutes
FROM typed_events o JOIN typed_events w ON o.series_id = w.series_id AND o.night = w.night
WHERE o.event = 'onset' AND w.event = 'wakeup' AND o.step IS NOT NULL AND w.step IS NOT NULL
