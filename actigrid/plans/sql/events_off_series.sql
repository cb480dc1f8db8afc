SELECT series_id, night, event, step2, target, 'null_step' AS reason FROM ev_imputed WHERE step2 IS NULL
UNION ALL
SELECT e.series_id, e.night, e.event, e.step2, e.target, 'no_sample' FROM ev_imputed e
WHERE e.step2 IS NOT NULL AND NOT EXISTS (SELECT 1 FROM typed_samples s WHERE s.series_id = e.series_id AND s.step = e.step2)
