SELECT series_id, target_sw, count(*) AS samples FROM scored WHERE target_sw IS NOT NULL GROUP BY series_id, target_sw
