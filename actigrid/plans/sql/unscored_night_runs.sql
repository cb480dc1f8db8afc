SELECT series_id, min(night) AS first_night, max(night) AS last_night, max(night) - min(night) + 1 AS nights
FROM (SELECT *, night - row_number() OVER (PARTITION BY series_id ORDER BY night) AS grp
      FROM (SELECT series_id, night FROM typed_events GROUP BY series_id, night HAVING count(step) = 0))
GROUP BY series_id, grp
